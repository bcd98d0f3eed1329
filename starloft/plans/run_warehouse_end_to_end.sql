WITH kept AS (
    SELECT * FROM {{csv_records}}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC, file_name DESC, line_no DESC) = 1
), accepted AS (
    SELECT order_id, quantity, net, first(ordered_at) OVER by_line AS ordered_at, first(city_id) OVER by_line AS city_id
    FROM kept
    WHERE ordered_at IS NOT NULL AND quantity > 0 AND unit_price > 0 AND coalesce(discount, 0) BETWEEN 0 AND 1
    WINDOW by_line AS (PARTITION BY order_id ORDER BY line_id)
)
SELECT date_trunc('month', ordered_at)::DATE AS order_month, region, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units, sum(net)::DECIMAL(18,2) AS revenue,
    revenue::DOUBLE / order_count AS avg_order_value
FROM accepted LEFT JOIN cities USING (city_id)
GROUP BY 1, 2
