WITH loads AS (
    SELECT table_name, min(logged_at)::DATE AS load_date, last(status ORDER BY logged_at, entry_id) AS outcome,
        last(row_count ORDER BY logged_at, entry_id) AS reported, count(*) FILTER (status = 'started') AS starts
    FROM (SELECT DISTINCT * FROM load_log)
    GROUP BY load_id, table_name
)
SELECT load_date, outcome AS status, count(*) AS load_count, count(DISTINCT table_name) AS table_count,
    count(*) FILTER (starts > 1) AS retried_loads, coalesce(sum(reported), 0)::BIGINT AS reported_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS day_share
FROM loads
GROUP BY 1, 2
