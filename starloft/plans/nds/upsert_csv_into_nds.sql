SELECT line_id, revision, order_id, ordered_at, customer_id, segment, city_id, product_id, product_name, quantity,
    unit_price, discount, coalesce(file_name, 'sales_flat') AS source_name
FROM (SELECT * FROM sales_flat UNION ALL BY NAME SELECT * FROM {{csv_records}} WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC, file_name DESC NULLS LAST, line_no DESC) = 1
