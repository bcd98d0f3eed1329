WITH names AS (
    SELECT unnest(['discount', 'quantity', 'returned', 'ship_days', 'unit_price']) AS name
), cells AS (
    SELECT line_id, name, CASE name WHEN 'discount' THEN discount::DOUBLE WHEN 'quantity' THEN quantity
        WHEN 'returned' THEN returned::INT WHEN 'ship_days' THEN ship_date - order_date ELSE unit_price END AS value
    FROM {{current_lines}}, names
), ranked AS (
    SELECT a.name AS measure_a, b.name AS measure_b, a.value AS x, b.value AS y,
        rank() OVER by_a + count(*) OVER by_a AS twice_rank_x, rank() OVER by_b + count(*) OVER by_b AS twice_rank_y
    FROM cells a JOIN cells b ON a.line_id = b.line_id AND a.name < b.name
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    WINDOW by_a AS (PARTITION BY a.name, b.name ORDER BY a.value), by_b AS (PARTITION BY a.name, b.name ORDER BY b.value)
)
SELECT measure_a, measure_b, count(x) AS line_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(twice_rank_x, twice_rank_y) END AS spearman
FROM (SELECT a.name AS measure_a, b.name AS measure_b FROM names a JOIN names b ON a.name < b.name)
    LEFT JOIN ranked USING (measure_a, measure_b)
GROUP BY ALL
