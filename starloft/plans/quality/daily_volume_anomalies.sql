WITH lines AS (SELECT * FROM {{current_lines}} WHERE ordered_at IS NOT NULL), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM lines
), daily AS (
    SELECT c.channel, calendar.order_date, count(line_id) AS line_count
    FROM (SELECT DISTINCT channel FROM lines) c CROSS JOIN calendar
        LEFT JOIN lines ON lines.channel IS NOT DISTINCT FROM c.channel AND lines.order_date = calendar.order_date
    GROUP BY ALL
)
SELECT this.channel, this.order_date, this.line_count, if(count(*) = 5, median(past.line_count), NULL)::BIGINT AS baseline,
    CASE WHEN coalesce(baseline, 0) = 0 THEN 'unjudged' WHEN this.line_count > 2 * baseline THEN 'high'
        WHEN this.line_count < baseline / 2 THEN 'low' ELSE 'normal' END AS verdict
FROM daily this LEFT JOIN daily past
    ON past.channel IS NOT DISTINCT FROM this.channel AND this.order_date - past.order_date IN (7, 14, 21, 28, 35)
GROUP BY 1, 2, 3
