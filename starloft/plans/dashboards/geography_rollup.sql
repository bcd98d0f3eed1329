SELECT (3 - grouping(region) - grouping(country) - grouping(city_id))::INT AS geo_depth,
    grouping(channel) = 1 AS all_channels, region, country, city_id, channel, sum(net)::DECIMAL(18,2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    revenue::DOUBLE / order_count AS avg_order_value
FROM {{located_lines}}
GROUP BY ROLLUP (region, country, city_id), ROLLUP (channel)
HAVING count(*) > 0
