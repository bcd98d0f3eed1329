WITH products AS {{current_products}}, tagged AS (
    SELECT DISTINCT product_id, lower(trim(tag, ' ')) AS tag
    FROM (SELECT product_id, unnest(tags) AS tag FROM products)
    WHERE trim(tag, ' ') <> ''
), bridge AS (
    SELECT product_id, tag, 1 / count(*) OVER (PARTITION BY product_id) AS weight
    FROM products LEFT JOIN tagged USING (product_id)
)
SELECT tag, count(*) AS product_count, coalesce(sum(revenue), 0)::DECIMAL(18,2) AS full_revenue,
    coalesce(sum(revenue * weight), 0) AS weighted_revenue
FROM bridge LEFT JOIN (SELECT product_id, sum(net) AS revenue FROM {{current_lines}} GROUP BY ALL) USING (product_id)
GROUP BY ALL
