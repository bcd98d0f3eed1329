WITH used(table_name, column_name, kind, id) AS (
    SELECT 'sales_flat', 'customer_id', 'customer', customer_id FROM sales_flat
    UNION ALL SELECT 'sales_flat', 'product_id', 'product', product_id FROM sales_flat
    UNION ALL SELECT 'sales_flat', 'supplier_id', 'supplier', supplier_id FROM sales_flat
    UNION ALL SELECT 'sales_flat', 'category_id', 'category', category_id FROM sales_flat
    UNION ALL SELECT 'sales_flat', 'city_id', 'city', city_id FROM sales_flat
    UNION ALL SELECT 'product_snapshots', 'supplier_id', 'supplier', supplier_id FROM product_snapshots
    UNION ALL SELECT 'product_snapshots', 'category_id', 'category', category_id FROM product_snapshots
    UNION ALL SELECT 'customer_changes', 'city_id', 'city', city_id FROM customer_changes
    UNION ALL SELECT 'supplier_register', 'city_id', 'city', city_id FROM supplier_register
    UNION ALL SELECT 'supplier_register', 'parent_id', 'supplier', parent_id FROM supplier_register
    UNION ALL SELECT 'categories', 'parent_id', 'category', parent_id FROM categories
), known(kind, id) AS (
    SELECT 'customer', customer_id FROM customer_changes
    UNION SELECT 'product', product_id FROM product_snapshots
    UNION SELECT 'supplier', supplier_id FROM supplier_register
    UNION SELECT 'category', category_id FROM categories
    UNION SELECT 'city', city_id FROM cities
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM used ANTI JOIN known USING (kind, id)
WHERE id IS NOT NULL
GROUP BY ALL
