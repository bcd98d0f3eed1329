WITH latest AS (
    SELECT date_trunc('month', target_month)::DATE AS plan_month, region, category_id, target_revenue AS target
    FROM sales_targets
    QUALIFY row_number() OVER (PARTITION BY team_id, plan_month, region, category_id ORDER BY issued_at DESC, target_id DESC) = 1
), cells AS (
    SELECT plan_month, region, category_id, coalesce(sum(net), 0)::DECIMAL(18,2) AS revenue,
        sum(target)::DECIMAL(18,2) AS target_revenue
    FROM (
        SELECT * FROM latest WHERE target IS NOT NULL
        UNION ALL BY NAME
        SELECT order_month AS plan_month, region, category_id, net FROM {{located_lines}} WHERE ordered_at IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, (revenue - target_revenue)::DECIMAL(18,2) AS plan_gap,
    CASE WHEN target_revenue > 0 THEN revenue::DOUBLE / target_revenue END AS attainment,
    (sum(revenue) OVER so_far)::DECIMAL(18,2) AS ytd_revenue,
    coalesce(sum(target_revenue) OVER so_far, 0)::DECIMAL(18,2) AS ytd_target
FROM cells
WINDOW so_far AS (PARTITION BY region, category_id, year(plan_month) ORDER BY plan_month)
