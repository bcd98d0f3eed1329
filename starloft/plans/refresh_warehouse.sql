SELECT unnest(['nds.sales_lines', 'dds.fact_sales', 'marts.sales', 'marts.gross_margin']) AS table_name,
    count(*) AS line_count, coalesce(sum(net), 0)::DECIMAL(18,2) AS revenue
FROM {{current_lines}}
