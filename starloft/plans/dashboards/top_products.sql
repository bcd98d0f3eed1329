SELECT order_month, region, row_number() OVER (market ORDER BY sum(net) DESC, product_id)::INT AS rank_no, product_id,
    sum(net)::DECIMAL(18,2) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
    sum(net)::DOUBLE / nullif(sum(sum(net)) OVER market, 0) AS revenue_share
FROM {{located_lines}}
WHERE product_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY order_month, region, product_id
WINDOW market AS (PARTITION BY order_month, region)
QUALIFY rank_no <= 10
