-- uses: orders_in_scope
SELECT
    visited.rev_loc_id AS name_location_id,
    ordering.rev_loc_id AS address_location_id,
    (SELECT name FROM master_file WHERE record_id = visited.rev_loc_id) AS name_location,
    (SELECT name FROM master_file WHERE record_id = ordering.rev_loc_id) AS address_location,
    count(*) AS order_count,
    min(o.ordering_date)::DATE AS first_order_day,
    max(o.ordering_date)::DATE AS last_order_day
FROM orders_in_scope o
JOIN pat_enc e USING (pat_enc_csn_id)
JOIN master_file visited ON visited.record_id = e.department_id
JOIN master_file ordering ON ordering.record_id = o.pat_loc_id
WHERE visited.rev_loc_id <> ordering.rev_loc_id
GROUP BY visited.rev_loc_id, ordering.rev_loc_id
