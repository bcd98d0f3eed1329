WITH lines AS (SELECT * FROM {{located_lines}} WHERE ordered_at IS NOT NULL), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM lines
), daily AS (
    SELECT r.region, calendar.order_date, coalesce(sum(net), 0)::DECIMAL(18,2) AS revenue
    FROM (SELECT DISTINCT region FROM lines) r CROSS JOIN calendar
        LEFT JOIN lines ON lines.region IS NOT DISTINCT FROM r.region AND lines.order_date = calendar.order_date
    GROUP BY ALL
)
SELECT *, (revenue - lag(revenue) OVER in_time)::DECIMAL(18,2) AS revenue_change,
    (sum(revenue) OVER in_time)::DECIMAL(18,2) AS running_revenue,
    avg(revenue) OVER (in_time ROWS 6 PRECEDING) AS moving_avg_7d
FROM daily
WINDOW in_time AS (PARTITION BY region ORDER BY order_date)
