SELECT line_id, order_date, city_name, country, region, category_name, segment, product_name, quantity, net, returned, note
FROM {{located_lines}} LEFT JOIN categories USING (category_id)
