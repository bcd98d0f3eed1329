SELECT file_name,
    if(count(reason) * 5 > count(line_no), 'failed', 'succeeded') AS status,
    count(line_no) AS record_count,
    count(reason) AS malformed_count,
    if(status = 'failed', 0, record_count - malformed_count) AS loaded_count
FROM (SELECT DISTINCT file_name FROM sales_csv) LEFT JOIN {{csv_records}} USING (file_name)
GROUP BY file_name
