WITH loads AS (
    SELECT DISTINCT make_date(year(received_at), if(month(received_at) > 6, 7, 1), 1) AS load_day
    FROM (SELECT received_at FROM sales_flat UNION SELECT received_at FROM customer_changes)
), arrivals AS (
    SELECT customer_id, min(received_at) AS known_since FROM customer_changes GROUP BY 1
), judged AS (
    SELECT load_day, line_id, revision,
        [name FOR name IN [
            if(discount NOT BETWEEN 0 AND 1, 'bad_discount', NULL),
            if(unit_price > 0, NULL, 'bad_price'),
            if(quantity > 0, NULL, 'bad_quantity'),
            if(customer_id IS NULL OR known_since < load_day + INTERVAL 6 MONTH, NULL, 'unknown_customer')
        ] IF name IS NOT NULL] AS reasons
    FROM loads JOIN sales_flat ON received_at < load_day + INTERVAL 6 MONTH LEFT JOIN arrivals USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY load_day, line_id ORDER BY revision DESC) = 1
), followed AS (
    SELECT *, lead(load_day) OVER in_time AS next_load, lead(revision) OVER in_time > revision AS raised,
        max(revision) OVER (PARTITION BY line_id) AS highest
    FROM judged
    WINDOW in_time AS (PARTITION BY line_id ORDER BY load_day)
)
SELECT line_id, min(load_day) AS first_held_load, arg_min(reasons, load_day) AS first_reasons, count(*)::INT AS loads_held,
    max(highest) AS revision, last(next_load ORDER BY load_day) AS released_load,
    CASE last(raised ORDER BY load_day) WHEN true THEN 'corrected' WHEN false THEN 'customer_arrived' END AS release_cause
FROM followed
WHERE len(reasons) > 0
GROUP BY line_id
