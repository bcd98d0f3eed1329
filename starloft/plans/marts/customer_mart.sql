WITH lines AS (SELECT * FROM {{current_lines}} WHERE customer_id IS NOT NULL), gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM lines
    GROUP BY customer_id, order_date
), channels AS (
    SELECT customer_id, channel, count(*) AS n FROM lines WHERE channel IS NOT NULL GROUP BY ALL
)
SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(net)::DECIMAL(18,2) AS revenue,
    revenue::DOUBLE / order_count AS avg_order_value, count(*) FILTER (returned) / count(*) AS return_rate,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    (SELECT median(gap) FROM gaps WHERE gaps.customer_id = lines.customer_id) AS median_gap_days,
    (SELECT first(channel ORDER BY n DESC, channel) FROM channels WHERE channels.customer_id = lines.customer_id) AS top_channel
FROM lines
GROUP BY customer_id
