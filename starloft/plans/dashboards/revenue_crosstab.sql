SELECT country, date_trunc('quarter', ordered_at)::DATE AS order_quarter,
    sum(net) FILTER (channel = 'web')::DECIMAL(18,2) AS web,
    sum(net) FILTER (channel = 'app')::DECIMAL(18,2) AS app,
    sum(net) FILTER (channel = 'shop')::DECIMAL(18,2) AS shop,
    sum(net) FILTER (channel = 'phone')::DECIMAL(18,2) AS phone,
    sum(net) FILTER (channel = 'dealer')::DECIMAL(18,2) AS dealer,
    sum(net) FILTER (coalesce(channel, '') NOT IN ('web', 'app', 'shop', 'phone', 'dealer'))::DECIMAL(18,2) AS other_channels,
    sum(net)::DECIMAL(18,2) AS total_revenue
FROM {{located_lines}}
GROUP BY ALL
