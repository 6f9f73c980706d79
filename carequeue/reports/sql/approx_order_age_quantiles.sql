-- uses: orders_in_scope
WITH ages AS (
    SELECT order_type_c, count(*) AS n, list_sort(list((DATE '2024-06-30' - ordering_date::DATE)::INT)) AS ascending
    FROM orders_in_scope
    WHERE ordering_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_type_c,
    n AS order_count,
    ascending[(50 * n + 99) // 100] AS p50_age,
    ascending[(90 * n + 99) // 100] AS p90_age,
    ascending[(99 * n + 99) // 100] AS p99_age
FROM ages
