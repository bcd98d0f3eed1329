WITH lines AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, order_month) AS months_later, max(order_month) OVER () AS last_month
    FROM {{customer_lines}}
)
SELECT cohort_month, month_offset::INT AS month_offset, count(DISTINCT customer_id) AS cohort_size,
    count(DISTINCT customer_id) FILTER (months_later = month_offset) AS active_customers,
    active_customers / cohort_size AS retention_rate,
    coalesce(sum(net) FILTER (months_later = month_offset), 0)::DECIMAL(18,2) AS revenue,
    sum(net) FILTER (months_later <= month_offset)::DOUBLE / cohort_size AS cumulative_per_customer
FROM (SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, last_month))) AS month_offset FROM lines)
GROUP BY 1, 2
