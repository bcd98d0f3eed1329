SELECT p.product_id,
    coalesce(sha256('product|' || length(product_id::VARCHAR) || ':' || product_id)[:32], repeat('0', 32)) AS product_key,
    coalesce(product_name, 'Unknown') AS product_name, coalesce(brand, 'Unknown') AS brand, list_price,
    coalesce(own.category_name, 'Unknown') AS category_name,
    coalesce(parent.category_name, 'Unknown') AS parent_category_name,
    coalesce(supplier_name, 'Unknown') AS supplier_name, coalesce(country, 'Unknown') AS supplier_country,
    coalesce(cities.region, 'Unknown') AS supplier_region,
    coalesce(snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots), false) AS is_listed
FROM (SELECT * FROM {{current_products}} UNION ALL BY NAME SELECT NULL AS product_id) p
    LEFT JOIN categories own USING (category_id)
    LEFT JOIN categories parent ON parent.category_id = own.parent_id
    LEFT JOIN supplier_register USING (supplier_id)
    LEFT JOIN cities USING (city_id)
