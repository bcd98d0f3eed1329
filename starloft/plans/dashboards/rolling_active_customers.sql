WITH visits AS (
    SELECT channel, customer_id, order_date AS bought_on, min(order_date) OVER (PARTITION BY channel, customer_id) AS first_on
    FROM {{customer_lines}}
    GROUP BY 1, 2, 3
), calendar AS (
    SELECT unnest(generate_series(min(bought_on), max(bought_on), INTERVAL 1 DAY))::DATE AS order_date FROM visits
)
SELECT c.channel, order_date, count(DISTINCT customer_id) FILTER (bought_on = order_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (bought_on > order_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d,
    count(DISTINCT customer_id) FILTER (first_on = order_date) AS new_customers
FROM (SELECT DISTINCT channel FROM visits) c CROSS JOIN calendar
    LEFT JOIN visits ON visits.channel IS NOT DISTINCT FROM c.channel AND bought_on BETWEEN order_date - 29 AND order_date
GROUP BY 1, 2
