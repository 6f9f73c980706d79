SELECT
    o.order_proc_id AS order_id,
    -- The order types, order classes and procedure categories that are out of scope.
    coalesce(o.order_type_c NOT IN (
        3, 6, 7, 10, 16, 17, 18, 26, 35, 43, 46, 59, 63, 105, 999, 1001, 1002, 1007
    ), false) AS type_ok,
    coalesce(rtrim(o.order_class_c, ' ') NOT IN (
        '1', '2', '3', '4', '6', '9', '10', '11', '12', '13', '23', '43'
    ), false) AS class_ok,
    coalesce(rtrim(m.proc_cat_id, ' ') NOT IN (
        '27', '34', '41', '58', '78', '83', '84', '88', '93', '94', '95', '97', '150'
    ), false) AS category_ok,
    coalesce(o.standing_exp_date::DATE >= DATE '2024-06-30', true) AS unexpired,
    type_ok AND class_ok AND category_ok AND unexpired AS in_scope
FROM order_proc o
LEFT JOIN master_file m ON m.record_id = o.proc_id
