SELECT line_id, revision, order_id, product_id, quantity, net, order_month,
    CASE WHEN received_at < '2024-12-01' THEN 1 WHEN received_at < '2025-01-01' THEN 2 ELSE 3 END AS load_no
FROM {{current_lines}}
