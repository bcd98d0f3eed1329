SELECT channel, measure_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (
    SELECT channel, unnest(['quantity', 'unit_price', 'discount']) AS measure_name,
        unnest([quantity::DOUBLE, unit_price::DOUBLE, discount::DOUBLE]) AS value
    FROM {{current_lines}}
)
GROUP BY ALL
