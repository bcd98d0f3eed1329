WITH lines AS {{current_lines}}, last_changes AS (
    SELECT line_id, tier, is_deleted
    FROM lines JOIN customer_changes c ON c.customer_id = lines.customer_id AND changed_at <= ordered_at
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT l.line_id, coalesce(strftime(ordered_at, '%Y%m%d')::INT, -1) AS date_key,
    coalesce(customer_key, repeat('0', 32)) AS customer_key,
    coalesce(sha256('product|' || length(p.product_id::VARCHAR) || ':' || p.product_id)[:32], repeat('0', 32)) AS product_key,
    coalesce(sha256('supplier|' || length(s.supplier_id::VARCHAR) || ':' || s.supplier_id)[:32], repeat('0', 32)) AS supplier_key,
    coalesce(sha256('city|' || length(c.city_id::VARCHAR) || ':' || c.city_id)[:32], repeat('0', 32)) AS city_key,
    status_key,
    if(NOT is_deleted, last_changes.tier, 'Unknown') AS tier,
    if(p.product_id IS NULL, 'Unknown', p.product_name) AS product_name,
    if(s.supplier_id IS NULL, 'Unknown', supplier_name) AS supplier_name,
    if(c.city_id IS NULL, 'Unknown', c.region) AS region,
    l.status, quantity, net
FROM lines l
    LEFT JOIN last_changes USING (line_id)
    LEFT JOIN {{customer_history}} v
        ON v.customer_id = l.customer_id AND ordered_at >= valid_from AND ordered_at < coalesce(valid_to, 'infinity')
    LEFT JOIN {{current_products}} p ON p.product_id = l.product_id
    LEFT JOIN supplier_register s ON s.supplier_id = l.supplier_id
    LEFT JOIN cities c ON c.city_id = l.city_id
    JOIN {{status_keys}} k
        ON (l.status, l.channel, l.payment, l.returned) IS NOT DISTINCT FROM (k.status, k.channel, k.payment, k.returned)
