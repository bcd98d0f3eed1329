WITH ranked AS (
    SELECT product_id, sum(net)::DECIMAL(18,2) AS revenue, row_number() OVER best_first AS rank_no,
        sum(sum(net)) OVER best_first AS running, sum(sum(net)) OVER () AS total
    FROM {{current_lines}}
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(net) > 0
    WINDOW best_first AS (ORDER BY sum(net) DESC, product_id)
)
SELECT product_id, revenue, rank_no, running::DOUBLE / total AS cumulative_share,
    CASE WHEN running - revenue < total * 0.8 THEN 'A' WHEN running - revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
