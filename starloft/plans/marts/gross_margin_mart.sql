WITH costed AS (
    SELECT l.*, (SELECT arg_max(unit_cost, snapshot_date) FROM product_snapshots p
        WHERE p.product_id = l.product_id AND snapshot_date <= l.order_date) AS unit_cost
    FROM {{current_lines}} l
)
SELECT order_month, category_id, count(*) AS line_count, count(*) - count(unit_cost) AS uncosted_lines,
    sum(net)::DECIMAL(18,2) AS revenue,
    coalesce(sum(net) FILTER (unit_cost IS NOT NULL), 0)::DECIMAL(18,2) AS costed_revenue,
    coalesce(sum(quantity::DECIMAL(20,0) * unit_cost), 0)::DECIMAL(18,2) AS goods_cost,
    (costed_revenue - goods_cost)::DOUBLE / nullif(costed_revenue, 0) AS margin_rate
FROM costed
GROUP BY 1, 2
