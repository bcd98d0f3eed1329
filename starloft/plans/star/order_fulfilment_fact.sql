WITH placed AS (
    SELECT order_id, min(ordered_at) AS ordered_at, if(count(ship_date) = count(*), max(ship_date), NULL) AS shipped_on
    FROM {{current_lines}}
    GROUP BY order_id
), parcels AS (
    SELECT order_id, parcel, min(event_at) FILTER (status = 'accepted') AS accepted,
        min(event_at) FILTER (status = 'delivered') AS delivered
    FROM {{tracking_events}}
    WHERE parcel IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, ordered_at, shipped_on, count(parcel) AS parcel_count, count(delivered) AS delivered_parcels,
    min(accepted) AS accepted_at, if(parcel_count = delivered_parcels, max(delivered), NULL) AS delivered_at,
    date_sub('second', ordered_at, delivered_at) AS delivery_seconds
FROM placed LEFT JOIN parcels USING (order_id)
GROUP BY 1, 2, 3
