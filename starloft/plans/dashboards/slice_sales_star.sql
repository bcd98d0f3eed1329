SELECT year(ordered_at)::INT AS year_no, quarter(ordered_at)::INT AS quarter_no, region, tier, channel,
    sum(l.net)::DECIMAL(18,2) AS revenue, coalesce(sum(l.quantity), 0)::BIGINT AS units,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    revenue::DOUBLE / order_count AS avg_order_value,
    count(*) FILTER (returned) / count(*) AS return_rate
FROM {{current_lines}} l JOIN {{build_star_schema}} USING (line_id)
GROUP BY 1, 2, 3, 4, 5
