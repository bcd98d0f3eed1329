WITH arrivals AS (
    SELECT *, make_date(year(received_at), if(month(received_at) <= 6, 1, 7), 1) AS half_year FROM {{priced_revisions}}
), batches AS (
    SELECT half_year AS batch_start, count(*) AS rows_read,
        if(row_number() OVER (ORDER BY half_year) = least(3, count(*) OVER ()), 2, 1) AS attempts
    FROM arrivals
    GROUP BY half_year
), states AS (
    SELECT batches.*, line_id, max(revision) AS revision_after, arg_max(net, revision) AS net,
        max(revision) FILTER (half_year < batch_start) AS revision_before
    FROM batches JOIN arrivals ON half_year <= batch_start
    GROUP BY ALL
)
SELECT batch_start, attempts, rows_read, count(*) FILTER (revision_before IS NULL) AS inserted_lines,
    count(*) FILTER (revision_after > revision_before) AS updated_lines, count(*) AS table_lines,
    sum(net)::DECIMAL(18,2) AS table_net
FROM states
GROUP BY ALL
