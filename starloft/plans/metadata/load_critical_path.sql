WITH RECURSIVE entries AS (
    SELECT *, dense_rank() OVER (ORDER BY logged_at, entry_id) AS place FROM load_log
), loads AS (
    SELECT load_id, table_name, min(place) AS first_place, max(place) AS last_place, min(logged_at) AS started_at,
        max(logged_at) AS ended_at, flatten(list(inputs)) AS all_inputs
    FROM entries
    GROUP BY ALL
), waits AS (
    SELECT own.last_place, max(other.last_place) AS awaited
    FROM loads own JOIN loads other ON other.load_id = own.load_id
    WHERE list_contains(own.all_inputs, other.table_name) AND other.last_place < own.first_place
    GROUP BY 1
), path AS (
    SELECT max(last_place) AS last_place, min(started_at) AS run_started_at FROM loads GROUP BY load_id
    UNION ALL
    SELECT awaited, run_started_at FROM path JOIN waits USING (last_place)
)
SELECT load_id, (row_number() OVER in_order)::INT AS step_no, table_name, started_at, ended_at,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS work_seconds,
    date_diff('microsecond', coalesce(lag(ended_at) OVER in_order, run_started_at), started_at) / 1e6 AS wait_seconds
FROM path JOIN loads USING (last_place)
WINDOW in_order AS (PARTITION BY load_id ORDER BY last_place)
