WITH loads(load_no, ends_at) AS (
    VALUES (1, TIMESTAMP '2024-12-31'), (2, TIMESTAMP '2025-01-01'), (3, TIMESTAMP 'infinity')
), lines AS (
    SELECT * FROM loads JOIN {{priced_revisions}} ON received_at < ends_at
    QUALIFY row_number() OVER (PARTITION BY load_no, line_id ORDER BY revision DESC) = 1
), last_changes AS (
    SELECT load_no, line_id, tier, is_deleted
    FROM lines JOIN customer_changes c
        ON c.customer_id = lines.customer_id AND changed_at <= ordered_at AND c.received_at < ends_at
    QUALIFY row_number() OVER (PARTITION BY load_no, line_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT load_no, order_month, region, if(NOT is_deleted, last_changes.tier, 'Unknown') AS tier, count(*) AS line_count,
    sum(net)::DECIMAL(18,2) AS revenue, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM lines LEFT JOIN last_changes USING (load_no, line_id) LEFT JOIN cities USING (city_id)
GROUP BY 1, 2, 3, 4
