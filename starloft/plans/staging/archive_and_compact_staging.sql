WITH revisions AS (
    SELECT line_id, revision, received_at, net, count(*) AS copies,
        received_at < (SELECT max(received_at) - INTERVAL 90 DAY FROM sales_flat) AS is_old
    FROM {{priced_revisions}}
    GROUP BY line_id, revision, received_at, net
), judged AS (
    SELECT *, is_old AND revision < max(revision) FILTER (is_old) OVER (PARTITION BY line_id) AS archived FROM revisions
)
SELECT date_trunc('month', received_at)::DATE AS received_month, sum(copies)::BIGINT AS rows_before,
    sum(copies - 1)::BIGINT AS dropped_copies, count(*) FILTER (archived) AS archived_rows,
    count(*) FILTER (NOT archived) AS kept_rows, coalesce(sum(net) FILTER (archived), 0)::DECIMAL(18,2) AS archived_net,
    coalesce(sum(net) FILTER (NOT archived), 0)::DECIMAL(18,2) AS kept_net
FROM judged
GROUP BY 1
