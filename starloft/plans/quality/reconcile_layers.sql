WITH target AS (
    SELECT * FROM {{priced_revisions}}
    WHERE received_at < '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1
)
SELECT coalesce(s.order_month, t.order_month) AS order_month, count(s.line_id) AS source_lines,
    count(t.line_id) AS target_lines, coalesce(sum(s.net), 0)::DECIMAL(18,2) AS source_net,
    coalesce(sum(t.net), 0)::DECIMAL(18,2) AS target_net, count(*) - target_lines AS missing_lines,
    count(*) - source_lines AS extra_lines, count(*) FILTER (s.net <> t.net) AS differing_lines,
    missing_lines = 0 AND extra_lines = 0 AND differing_lines = 0 AS is_balanced
FROM {{current_lines}} s FULL JOIN target t ON s.line_id = t.line_id AND s.order_month IS NOT DISTINCT FROM t.order_month
GROUP BY 1
