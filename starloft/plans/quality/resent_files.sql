WITH files AS (
    SELECT file_name, list(raw_line ORDER BY raw_line) AS content
    FROM sales_csv
    WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
    GROUP BY ALL
)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_file, len(content) AS record_count
FROM files
QUALIFY file_name <> original_file
