WITH ranked AS (
    SELECT struct_pack(shown := COLUMNS(*)::VARCHAR, place := dense_rank() OVER (ORDER BY [COLUMNS(*)])) AS "\0"
    FROM sales_flat
), counted AS (
    SELECT column_name, cell.place, if(column_name LIKE '%ed_at', left(cell.shown, 19), cell.shown) AS shown, count(*) AS n
    FROM (UNPIVOT ranked ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (shown IS NULL), 0)::BIGINT AS null_count,
    count(shown) AS distinct_count,
    arg_min(shown, place) AS min_value,
    arg_max(shown, place) AS max_value,
    first(shown ORDER BY n DESC, place) FILTER (shown IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (shown IS NOT NULL), 0) AS top_count
FROM (DESCRIBE sales_flat) LEFT JOIN counted USING (column_name)
GROUP BY column_name
