SELECT country, coalesce(sum(net) FILTER (chosen), 0)::DECIMAL(18,2) AS revenue,
    count(DISTINCT order_id) FILTER (chosen) AS order_count, revenue::DOUBLE / nullif(order_count, 0) AS avg_order_value,
    avg(coalesce(returned::INT, 0)) FILTER (chosen) AS return_rate,
    coalesce(sum(net) FILTER (NOT chosen), 0)::DECIMAL(18,2) AS prior_revenue,
    count(DISTINCT order_id) FILTER (NOT chosen) AS prior_order_count
FROM (SELECT *, ordered_at >= '2024-10-01' AS chosen FROM {{located_lines}})
WHERE channel IN ('web', 'app') AND ordered_at >= '2024-07-01' AND ordered_at < '2025-01-01'
GROUP BY country
