WITH revisions AS {{priced_revisions}}, closes AS (
    SELECT unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH))::DATE AS known_month
    FROM revisions
), known AS (
    SELECT known_month, order_month, net FROM closes JOIN revisions ON received_at < known_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY known_month, line_id ORDER BY revision DESC) = 1
)
SELECT m.order_month, closes.known_month, count(net) AS line_count, coalesce(sum(net), 0)::DECIMAL(18,2) AS revenue,
    line_count - lag(line_count, 1, 0) OVER in_time AS line_change,
    (revenue - lag(revenue, 1, 0) OVER in_time)::DECIMAL(18,2) AS revenue_change
FROM (SELECT DISTINCT order_month FROM revisions) m CROSS JOIN closes
    LEFT JOIN known ON known.known_month = closes.known_month AND known.order_month IS NOT DISTINCT FROM m.order_month
GROUP BY 1, 2
WINDOW in_time AS (PARTITION BY m.order_month ORDER BY closes.known_month)
QUALIFY line_change <> 0 OR revenue_change <> 0
