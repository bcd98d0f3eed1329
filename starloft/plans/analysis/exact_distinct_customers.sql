SELECT period_type, date_trunc(period_type, ordered_at)::DATE AS period_start, region, count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count
FROM {{customer_lines}} LEFT JOIN cities USING (city_id), unnest(['week', 'month', 'quarter', 'year']) kinds(period_type)
GROUP BY ALL
