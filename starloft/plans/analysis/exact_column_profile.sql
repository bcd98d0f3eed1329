SELECT received_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM (
    SELECT date_trunc('month', received_at)::DATE AS received_month,
        unnest(['line_id', 'order_id', 'customer_id', 'product_id', 'supplier_id', 'product_name', 'note']) AS column_name,
        unnest([line_id::VARCHAR, order_id::VARCHAR, customer_id::VARCHAR, product_id::VARCHAR, supplier_id::VARCHAR,
            product_name, note]) AS value
    FROM sales_flat
)
GROUP BY ALL
