-- The fields of a delivered record.
SELECT * FROM (VALUES
    (1, 'line_id', 'bigint'), (2, 'revision', 'int'), (3, 'order_id', 'bigint'), (4, 'ordered_at', 'time'),
    (5, 'customer_id', 'bigint'), (6, 'segment', 'text'), (7, 'city_id', 'bigint'), (8, 'product_id', 'bigint'),
    (9, 'product_name', 'text'), (10, 'quantity', 'int'), (11, 'unit_price', 'price'), (12, 'discount', 'fraction')
) layout(field_no, field_name, kind)
