WITH outcomes AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, entry_id) AS place FROM (SELECT DISTINCT * FROM load_log)
), failures AS (
    SELECT f.*, s.place AS recovery, s.logged_at AS recovered_at
    FROM (FROM outcomes WHERE status = 'failed') f
        ASOF LEFT JOIN (FROM outcomes WHERE status = 'succeeded') s ON s.table_name = f.table_name AND f.place < s.place
)
SELECT table_name, arg_min(entry_id, place) AS first_entry_id, min(logged_at) AS failed_at,
    string_split(first(error ORDER BY place), chr(10))[1] AS first_error, count(*) AS failure_count,
    count(DISTINCT load_id) AS load_count, recovered_at, date_sub('second', failed_at, recovered_at) AS outage_seconds
FROM failures
GROUP BY table_name, recovery, recovered_at
