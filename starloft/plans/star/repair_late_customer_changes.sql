SELECT line_id, l.customer_id, ordered_at,
    last(change_id ORDER BY changed_at, change_id) FILTER (c.received_at <= l.received_at) AS old_change_id,
    last(change_id ORDER BY changed_at, change_id) AS new_change_id,
    last(tier ORDER BY changed_at, change_id) FILTER (c.received_at <= l.received_at) AS old_tier,
    last(tier ORDER BY changed_at, change_id) AS new_tier
FROM {{current_lines}} l JOIN customer_changes c ON c.customer_id = l.customer_id AND changed_at <= ordered_at
GROUP BY ALL
HAVING old_change_id IS DISTINCT FROM new_change_id
