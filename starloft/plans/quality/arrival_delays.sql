WITH arrivals AS (
    SELECT DISTINCT line_id, revision, order_month, revision > 1 AS is_correction, received_at::DATE - order_date AS delay
    FROM {{priced_revisions}}
    WHERE ordered_at IS NOT NULL
)
SELECT order_month, is_correction, count(*) AS row_count, avg((delay <= 1)::INT) AS next_day_share,
    min(delay) FILTER (covered >= 0.5)::INT AS median_days, min(delay) FILTER (covered >= 0.99)::INT AS p99_days,
    max(delay)::INT AS max_days
FROM (SELECT *, cume_dist() OVER (PARTITION BY order_month, is_correction ORDER BY delay) AS covered FROM arrivals)
GROUP BY ALL
