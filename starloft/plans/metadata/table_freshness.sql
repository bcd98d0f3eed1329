WITH entries AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, entry_id) AS place FROM (SELECT DISTINCT * FROM load_log)
), successes AS (
    SELECT * FROM entries WHERE status = 'succeeded' QUALIFY place = max(place) OVER (PARTITION BY table_name)
)
SELECT table_name, arg_max(e.status, e.place) AS last_status, s.logged_at AS last_success_at, s.load_id AS last_load_id,
    s.row_count AS last_row_count, date_sub('second', s.logged_at, clock) AS age_seconds,
    count(*) FILTER (e.status = 'failed' AND e.place > coalesce(s.place, 0)) AS failures_since,
    coalesce(date_sub('second', s.logged_at, clock) > 86400, true) AS is_stale
FROM entries e LEFT JOIN successes s USING (table_name), (SELECT max(logged_at) AS clock FROM load_log)
GROUP BY ALL
