-- One row per field of each record of the right shape: its value, and whether that is empty or valid.
WITH shaped AS (
    SELECT file_name, line_no, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM sales_csv
    WHERE line_no > 1 AND regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){12}')
), cells AS (
    SELECT file_name, line_no, layout.*, fields[field_no] AS field,
        nullif(trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' '), '') AS value
    FROM shaped, {{csv_layout}} layout
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d') THEN try_strptime(value, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(value, '\d\d\.\d\d\.\d{4} \d\d:\d\d:[0-5]\d') THEN try_strptime(value, '%d.%m.%Y %H:%M:%S')
    END AS moment
    FROM cells
)
SELECT *, value IS NULL OR CASE kind
    WHEN 'text' THEN true
    WHEN 'time' THEN coalesce(year(moment) > 0, false)
    WHEN 'bigint' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
    WHEN 'int' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS INT) IS NOT NULL
    WHEN 'price' THEN regexp_full_match(value, '-?0*\d{1,10}([.,]\d{1,2})?')
    WHEN 'fraction' THEN regexp_full_match(value, '-?0*\d{1,2}([.,]\d{1,4})?')
END AS valid
FROM timed
