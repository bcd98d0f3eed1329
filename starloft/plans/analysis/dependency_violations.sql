WITH cells AS (
    SELECT unnest(['order_id', 'order_id', 'customer_id', 'product_id']) AS determinant,
        unnest(['ordered_at', 'city_id', 'segment', 'product_name']) AS dependent,
        unnest([order_id, order_id, customer_id, product_id]) AS key_value,
        unnest([ordered_at::VARCHAR, city_id::VARCHAR, segment, product_name]) AS value
    FROM {{current_lines}}
)
SELECT determinant, dependent, key_value, count(*) AS variant_count, sum(n)::BIGINT AS line_count, max(n) AS majority_lines
FROM (SELECT *, count(*) AS n FROM cells WHERE key_value IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
