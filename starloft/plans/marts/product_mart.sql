SELECT product_id, snapshot_date IS NOT NULL AS in_catalogue, p.product_name, count(line_id) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net), 0)::DECIMAL(18,2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyer_count,
    count(*) FILTER (returned) / nullif(line_count, 0) AS return_rate,
    min(order_date) AS first_sold_on, max(order_date) AS last_sold_on
FROM {{current_products}} p FULL JOIN {{current_lines}} USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY 1, 2, 3
