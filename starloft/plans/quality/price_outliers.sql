WITH priced AS (
    SELECT line_id, product_id, unit_price, median(unit_price::DECIMAL(18,3)) OVER product AS middle,
        count(*) OVER product AS priced_lines
    FROM {{current_lines}}
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT line_id, product_id, unit_price, middle::DOUBLE AS median_price, priced_lines,
    if(unit_price > middle, 'high', 'low') AS direction
FROM priced
WHERE priced_lines >= 5 AND middle > 0 AND (unit_price > 3 * middle OR 3 * unit_price < middle)
