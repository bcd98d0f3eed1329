SELECT parcel, status, event_at, order_id, carrier, request_id,
    min(fetched_at) OVER (PARTITION BY parcel, status, event_at) AS first_fetched_at
FROM {{tracking_events}}
WHERE parcel IS NOT NULL AND status IS NOT NULL AND event_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcel, status, event_at ORDER BY fetched_at DESC, request_id DESC, item_no DESC) = 1
