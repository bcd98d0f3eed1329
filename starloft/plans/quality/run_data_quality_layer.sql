SELECT received_month, rule_name, count(*) AS checked_lines, count(*) FILTER (passed IS NOT TRUE) AS failed_lines,
    count(*) FILTER (passed) / count(*) AS pass_rate
FROM (
    SELECT date_trunc('month', received_at)::DATE AS received_month,
        unnest(['order_time_present', 'quantity_positive', 'price_positive', 'discount_in_range', 'status_known',
            'payment_format', 'shipped_after_order', 'city_known']) AS rule_name,
        unnest([ordered_at IS NOT NULL, quantity > 0, unit_price > 0, discount BETWEEN 0 AND 1,
            status IN ('open', 'shipped', 'closed'), regexp_full_match(payment, '[a-z]+'), ship_date >= order_date,
            city_id IN (SELECT city_id FROM cities)]) AS passed
    FROM {{current_lines}}
)
GROUP BY ALL
