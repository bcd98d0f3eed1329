WITH ranked AS (
    SELECT *, coalesce(contains(file_name, '20250312'), false) AS withdrawn,
        row_number() OVER (PARTITION BY line_id ORDER BY revision DESC, file_name DESC NULLS LAST, line_no DESC) AS place
    FROM {{offered_lines}}
), remaining AS (
    SELECT * FROM ranked WHERE NOT withdrawn QUALIFY place = min(place) OVER (PARTITION BY line_id)
)
SELECT line_id, o.file_name AS withdrawn_file, o.revision AS old_revision, o.net::DECIMAL(18,2) AS old_net,
    if(r.place IS NULL, 'removed', 'restored') AS outcome,
    CASE WHEN r.place IS NOT NULL THEN coalesce(r.file_name, 'sales_flat') END AS source_name, r.revision,
    date_trunc('month', r.ordered_at)::DATE AS order_month, r.net::DECIMAL(18,2) AS net
FROM ranked o LEFT JOIN remaining r USING (line_id)
WHERE o.place = 1 AND o.withdrawn
