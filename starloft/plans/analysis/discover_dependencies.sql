WITH names AS (
    SELECT unnest(['order_id', 'customer_id', 'product_id', 'category_id', 'supplier_id',
        'segment', 'city_id', 'channel', 'brand']) AS name, unnest(range(1, 10)) AS place
), cells AS (
    SELECT line_id, name, [order_id::VARCHAR, customer_id::VARCHAR, product_id::VARCHAR, category_id::VARCHAR,
        supplier_id::VARCHAR, segment, city_id::VARCHAR, channel, brand][place] AS value
    FROM {{current_lines}}, names
), variants AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value AS key_value, b.value, count(*) AS n
    FROM cells a JOIN cells b USING (line_id)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
), per_key AS (
    SELECT determinant, dependent, key_value, count(*) AS variant_count, sum(n) AS total, max(n) AS majority
    FROM variants
    GROUP BY ALL
)
SELECT determinant, dependent, coalesce(sum(total), 0)::BIGINT AS line_count, count(key_value) AS key_count,
    count(*) FILTER (variant_count > 1) AS violating_keys,
    coalesce(sum(total - majority), 0)::BIGINT AS exception_lines, exception_lines = 0 AS holds
FROM (SELECT a.name AS determinant, b.name AS dependent FROM names a, names b WHERE a.place <= 5 AND a.name <> b.name)
    LEFT JOIN per_key USING (determinant, dependent)
GROUP BY 1, 2
