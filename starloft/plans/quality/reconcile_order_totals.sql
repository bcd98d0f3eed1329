WITH billed AS (
    SELECT order_id, max(order_total) AS billed_total,
        (sum(net) + coalesce(max(shipping_fee), 0))::DECIMAL(18,2) AS computed_total,
        (billed_total - computed_total)::DECIMAL(18,2) AS difference,
        count(*) AS line_count, count(*) FILTER (revision > 1) AS revised_lines
    FROM {{current_lines}}
    GROUP BY order_id
)
SELECT order_id, CASE WHEN difference > 0 THEN 'overbilled' WHEN difference < 0 THEN 'underbilled' ELSE 'no_total' END AS finding,
    billed_total, computed_total, difference, line_count, revised_lines
FROM billed
WHERE difference IS DISTINCT FROM 0
