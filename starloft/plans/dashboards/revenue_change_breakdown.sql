WITH sold AS (
    SELECT category_id, product_id, date_trunc('quarter', ordered_at)::DATE AS order_quarter,
        sum(quantity) FILTER (quantity > 0) AS units, sum(net) FILTER (quantity > 0) AS amount,
        sum(if(quantity > 0, 0, net)) AS rest, sum(net) AS total
    FROM {{current_lines}}
    WHERE ordered_at IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT coalesce(b.category_id, a.category_id) AS category,
        coalesce(b.order_quarter, a.order_quarter + INTERVAL 1 YEAR)::DATE AS compared_quarter,
        a.amount AS old_amount, b.amount AS new_amount, a.total AS old_total, b.total AS new_total,
        coalesce(b.rest, 0) - coalesce(a.rest, 0) AS rest_change,
        ((a.amount * 100)::HUGEINT * (b.units - a.units) // a.units)::BIGINT * 0.01 AS volume
    FROM sold a FULL JOIN sold b ON b.order_quarter = a.order_quarter + INTERVAL 1 YEAR
        AND b.category_id IS NOT DISTINCT FROM a.category_id AND b.product_id IS NOT DISTINCT FROM a.product_id
)
SELECT category AS category_id, compared_quarter AS order_quarter,
    coalesce(sum(old_total), 0)::DECIMAL(18,2) AS prior_revenue,
    coalesce(sum(volume), 0)::DECIMAL(18,2) AS volume_effect,
    coalesce(sum(new_amount - old_amount - volume), 0)::DECIMAL(18,2) AS price_effect,
    coalesce(sum(new_amount) FILTER (old_amount IS NULL), 0)::DECIMAL(18,2) AS new_products,
    coalesce(-sum(old_amount) FILTER (new_amount IS NULL), 0)::DECIMAL(18,2) AS dropped_products,
    sum(rest_change)::DECIMAL(18,2) AS adjustments,
    coalesce(sum(new_total), 0)::DECIMAL(18,2) AS revenue
FROM paired
WHERE compared_quarter BETWEEN (SELECT min(order_quarter) + INTERVAL 1 YEAR FROM sold) AND (SELECT max(order_quarter) FROM sold)
GROUP BY ALL
