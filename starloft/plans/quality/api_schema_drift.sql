WITH RECURSIVE nodes AS (
    SELECT request_id, fetched_at, NULL::VARCHAR AS json_path, if(json_valid(body), body, '0')::JSON AS node
    FROM api_payloads
    WHERE http_status = 200 AND json_type(node) = 'OBJECT'
    UNION ALL
    SELECT request_id, fetched_at,
        if(json_type(node) = 'ARRAY', json_path || '[]', concat_ws('.', json_path, child.key)), child.value
    FROM nodes, LATERAL (SELECT key, arg_max(coalesce(value, 'null'), id) AS value FROM json_each(node) GROUP BY key) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
    CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(node)) END AS json_type,
    count(*) AS value_count, count(DISTINCT request_id) AS response_count,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM nodes
WHERE json_path IS NOT NULL
GROUP BY 1, 2
