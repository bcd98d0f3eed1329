SELECT customer_id, min(received_at) AS inferred_at, resolved_at, count(DISTINCT line_id) AS early_lines,
    arg_min(segment, (received_at, line_id, revision)) AS segment, resolved_at IS NULL AS is_placeholder
FROM sales_flat
    LEFT JOIN (SELECT customer_id, min(received_at) AS resolved_at FROM customer_changes GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL AND coalesce(received_at < resolved_at, true)
GROUP BY customer_id, resolved_at
