WITH lines AS {{current_lines}}, order_rows AS (
    SELECT order_id, arg_max(COLUMNS('ordered_at|customer_id|city_id|channel'), (received_at, line_id))
    FROM lines GROUP BY ALL
), customers AS (
    SELECT customer_id, arg_max(segment, (received_at, line_id)) AS segment FROM lines GROUP BY ALL
), products AS (
    SELECT product_id, arg_max(COLUMNS('product_name|brand|category_id'), (received_at, line_id)) FROM lines GROUP BY ALL
)
SELECT line_id, order_id, ordered_at, customer_id, segment, city_id, channel, product_id, product_name, brand,
    category_id, quantity, unit_price, discount
FROM (SELECT line_id, order_id, product_id, quantity, unit_price, discount FROM lines)
    JOIN order_rows USING (order_id) LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
