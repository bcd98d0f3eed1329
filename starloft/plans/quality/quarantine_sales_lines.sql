SELECT line_id, revision, order_id, ordered_at, product_id, quantity, unit_price, discount,
    [reason FOR reason IN [
        if(discount < 0 OR discount > 1, 'bad_discount', NULL),
        if(unit_price > 0, NULL, 'bad_price'),
        if(quantity > 0, NULL, 'bad_quantity'),
        if(ordered_at IS NULL, 'no_order_time', NULL),
        if(listed, NULL, 'unknown_product')
    ] IF reason IS NOT NULL] AS reasons
FROM {{current_lines}} LEFT JOIN (SELECT DISTINCT product_id, true AS listed FROM product_snapshots) USING (product_id)
WHERE len(reasons) > 0
