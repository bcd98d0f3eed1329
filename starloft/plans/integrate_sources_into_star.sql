WITH lines AS (
    SELECT * FROM {{offered_lines}}
    WHERE file_name IS NULL OR file_name IN (SELECT file_name FROM {{file_load_outcomes}} WHERE status = 'succeeded')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC, file_name DESC NULLS LAST, line_no DESC) = 1
), last_changes AS (
    SELECT line_id, tier, is_deleted
    FROM lines JOIN customer_changes c ON c.customer_id = lines.customer_id AND changed_at <= ordered_at
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT line_id, coalesce(file_name, if(received_at < '2024-12-01', 'export', 'stream')) AS source_name, revision, order_id,
    coalesce(strftime(ordered_at, '%Y%m%d')::INT, -1) AS date_key, if(NOT is_deleted, last_changes.tier, 'Unknown') AS tier,
    if(p.product_id IS NULL, 'Unknown', p.brand) AS brand, if(c.city_id IS NULL, 'Unknown', c.region) AS region,
    l.net::DECIMAL(18,2) AS net
FROM lines l
    LEFT JOIN last_changes USING (line_id)
    LEFT JOIN {{current_products}} p ON p.product_id = l.product_id
    LEFT JOIN cities c ON c.city_id = l.city_id
