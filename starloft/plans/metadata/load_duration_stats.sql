WITH attempted AS (
    SELECT table_name, logged_at, lead(status) OVER in_order AS outcome, lead(row_count) OVER in_order AS reported,
        epoch(lead(logged_at) OVER in_order - logged_at) AS duration
    FROM (SELECT DISTINCT * FROM load_log)
    WINDOW in_order AS (PARTITION BY load_id, table_name ORDER BY logged_at, entry_id)
    QUALIFY status = 'started'
)
SELECT table_name, date_trunc('month', logged_at)::DATE AS load_month, count(*) AS attempts,
    count(*) FILTER (outcome = 'failed') AS failed_attempts,
    count(*) - count(*) FILTER (outcome IN ('failed', 'succeeded')) AS unfinished_attempts,
    median(duration) FILTER (outcome = 'succeeded') AS median_seconds,
    max(duration) FILTER (outcome = 'succeeded') AS max_seconds,
    sum(coalesce(reported, 0)) FILTER (outcome = 'succeeded')
        / nullif(sum(duration) FILTER (outcome = 'succeeded'), 0) AS rows_per_second
FROM attempted
GROUP BY ALL
