SELECT order_month, region, segment, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    sum(net)::DECIMAL(18,2) AS revenue, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, revenue::DOUBLE / order_count AS avg_order_value,
    count(*) FILTER (returned) / count(*) AS return_rate
FROM {{located_lines}}
GROUP BY 1, 2, 3
