WITH lines AS (SELECT * FROM {{current_lines}} WHERE ordered_at IS NOT NULL), span AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month FROM lines
), monthly AS (
    SELECT category_id, span.order_month,
        coalesce(sum(net) FILTER (lines.order_month = span.order_month), 0)::DECIMAL(18,2) AS revenue,
        coalesce(sum(net) FILTER (lines.order_month BETWEEN date_trunc('year', span.order_month) AND span.order_month), 0)
            ::DECIMAL(18,2) AS ytd_revenue
    FROM span, lines
    GROUP BY ALL
)
SELECT this.*, earlier.revenue AS prior_revenue, earlier.ytd_revenue AS prior_ytd_revenue,
    if(earlier.revenue > 0, (this.revenue - earlier.revenue)::DOUBLE / earlier.revenue, NULL) AS growth_rate
FROM monthly this LEFT JOIN monthly earlier
    ON earlier.category_id IS NOT DISTINCT FROM this.category_id AND earlier.order_month = this.order_month - INTERVAL 1 YEAR
