-- Every record with its typed fields, and the reason if it isn't well-formed.
WITH parsed AS (
    SELECT file_name, line_no, list(value ORDER BY field_no) AS v, max(moment) FILTER (kind = 'time') AS ordered_at,
        string_agg(field_name, ',' ORDER BY field_no) FILTER (NOT valid OR (value IS NULL AND field_no <= 3)) AS bad_fields
    FROM {{csv_values}}
    GROUP BY ALL
)
SELECT file_name, line_no, raw_line, bad_fields,
    CASE WHEN v IS NULL THEN 'shape' WHEN bad_fields IS NOT NULL THEN 'value' END AS reason,
    try_cast(v[1] AS BIGINT) AS line_id, try_cast(v[2] AS INT) AS revision, try_cast(v[3] AS BIGINT) AS order_id,
    ordered_at, try_cast(v[5] AS BIGINT) AS customer_id, v[6] AS segment, try_cast(v[7] AS BIGINT) AS city_id,
    try_cast(v[8] AS BIGINT) AS product_id, v[9] AS product_name, try_cast(v[10] AS INT) AS quantity,
    try_cast(replace(v[11], ',', '.') AS DECIMAL(12,2)) AS unit_price,
    try_cast(replace(v[12], ',', '.') AS DECIMAL(6,4)) AS discount,
    round(coalesce(quantity, 0)::DECIMAL(20,0) * coalesce(unit_price, 0) * (1 - coalesce(discount, 0)), 2) AS net
FROM sales_csv LEFT JOIN parsed USING (file_name, line_no)
WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
