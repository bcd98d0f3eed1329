SELECT *, distinct_rows > 1 AS is_conflict
FROM (
    SELECT 'sales_flat' AS table_name, line_id AS key_id, NULL::TIMESTAMP AS key_time, count(*) AS row_count,
        count(DISTINCT whole_row) AS distinct_rows
    FROM sales_flat whole_row GROUP BY ALL
    UNION ALL
    SELECT 'customer_changes', customer_id, changed_at, count(*), count(DISTINCT whole_row)
    FROM customer_changes whole_row GROUP BY ALL
    UNION ALL
    SELECT 'product_snapshots', product_id, snapshot_date::TIMESTAMP, count(*), count(DISTINCT whole_row)
    FROM product_snapshots whole_row GROUP BY ALL
)
WHERE row_count > 1
