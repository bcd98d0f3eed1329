SELECT kept.line_id, kept.revision, kept.received_at, kept.order_id, kept.quantity, kept.unit_price, kept.discount,
    kept.status, kept.note, count(*) AS rows_seen, count(DISTINCT seen.revision) AS revisions_seen,
    bool_or(seen.revision < kept.revision AND seen.received_at > kept.received_at) AS out_of_order
FROM {{current_lines}} kept JOIN sales_flat seen USING (line_id)
GROUP BY ALL
