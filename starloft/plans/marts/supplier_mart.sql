WITH lines AS (
    SELECT *, date_trunc('quarter', ordered_at)::DATE AS order_quarter,
        if(ship_date >= order_date, ship_date - order_date, NULL) AS delay
    FROM {{current_lines}}
    WHERE supplier_id IS NOT NULL AND ordered_at IS NOT NULL
), covered AS (
    SELECT *, count(delay) OVER (scorecard ORDER BY delay) * 10 >= count(delay) OVER scorecard * 9 AS covers_most
    FROM lines
    WINDOW scorecard AS (PARTITION BY supplier_id, order_quarter)
)
SELECT supplier_id, order_quarter, supplier_name, count(*) AS line_count, sum(net)::DECIMAL(18,2) AS revenue,
    count(*) FILTER (returned) / count(*) AS return_rate, count(delay) AS timed_lines, avg(delay) AS avg_ship_days,
    min(delay) FILTER (covers_most)::INT AS p90_ship_days,
    rank() OVER (PARTITION BY order_quarter ORDER BY sum(net) DESC) AS revenue_rank
FROM covered LEFT JOIN supplier_register USING (supplier_id)
GROUP BY 1, 2, 3
