WITH listings AS (SELECT DISTINCT * FROM product_snapshots), snapshots AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS date_before FROM listings GROUP BY 1
), compared AS (
    SELECT s.snapshot_date, p.product_id, a.product_id IS NOT NULL AS was_listed, b.product_id IS NOT NULL AS is_listed,
        concat_ws(',',
            if(a.product_name IS DISTINCT FROM b.product_name, 'product_name', NULL),
            if(a.brand IS DISTINCT FROM b.brand, 'brand', NULL),
            if(a.category_id IS DISTINCT FROM b.category_id, 'category_id', NULL),
            if(a.supplier_id IS DISTINCT FROM b.supplier_id, 'supplier_id', NULL),
            if(a.list_price IS DISTINCT FROM b.list_price, 'list_price', NULL),
            if(a.unit_cost IS DISTINCT FROM b.unit_cost, 'unit_cost', NULL),
            if(a.tags IS DISTINCT FROM b.tags, 'tags', NULL)) AS differing
    FROM snapshots s CROSS JOIN (SELECT DISTINCT product_id FROM listings) p
        LEFT JOIN listings a ON a.product_id = p.product_id AND a.snapshot_date = s.date_before
        LEFT JOIN listings b ON b.product_id = p.product_id AND b.snapshot_date = s.snapshot_date
)
SELECT snapshot_date, product_id,
    CASE WHEN NOT was_listed THEN 'new' WHEN NOT is_listed THEN 'absent' WHEN differing = '' THEN 'unchanged'
        ELSE 'changed' END AS change_type,
    if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE was_listed OR is_listed
