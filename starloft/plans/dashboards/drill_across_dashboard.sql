WITH lines AS {{located_lines}}, deliveries AS (
    SELECT order_id, parcel, min(event_at) AS delivered_at
    FROM {{tracking_events}}
    WHERE order_id IS NOT NULL AND parcel IS NOT NULL AND status = 'delivered' AND event_at IS NOT NULL
    GROUP BY ALL
), first_lines AS (
    SELECT order_id, region FROM lines QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id)
), happenings AS (
    SELECT 'ordered' AS kind, order_date AS happened_on, region, net, customer_id, order_id FROM lines
    UNION ALL SELECT 'shipped', ship_date, region, net, NULL, order_id FROM lines
    UNION ALL SELECT 'delivered', delivered_at::DATE, region, NULL, NULL, order_id FROM deliveries LEFT JOIN first_lines USING (order_id)
)
SELECT date_trunc('week', happened_on)::DATE AS week_start, region, count(*) FILTER (kind = 'ordered') AS ordered_lines,
    coalesce(sum(net) FILTER (kind = 'ordered'), 0)::DECIMAL(18,2) AS ordered_net, count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (kind = 'shipped') AS shipped_lines, coalesce(sum(net) FILTER (kind = 'shipped'), 0)::DECIMAL(18,2) AS shipped_net,
    count(*) FILTER (kind = 'delivered') AS delivered_parcels, count(DISTINCT order_id) FILTER (kind = 'delivered') AS delivered_orders
FROM happenings
WHERE happened_on IS NOT NULL
GROUP BY 1, 2
