WITH lines AS {{located_lines}}, calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS snapshot_date FROM lines
)
SELECT snapshot_date, country, count(*) AS open_lines, sum(net)::DECIMAL(18,2) AS open_net,
    min(order_date) AS oldest_order_date
FROM calendar JOIN lines ON snapshot_date >= order_date AND snapshot_date < coalesce(ship_date, 'infinity')
GROUP BY ALL
