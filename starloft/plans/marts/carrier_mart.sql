WITH parcels AS (
    SELECT first(carrier ORDER BY event_at, carrier NULLS FIRST) FILTER (status = 'accepted') AS first_carrier,
        min(event_at) FILTER (status = 'accepted') AS accepted_at,
        epoch(min(event_at) FILTER (status = 'delivered') - accepted_at) / 3600 AS transit,
        count(*) FILTER (status = 'failed') AS failures
    FROM {{load_tracking_api_to_nds}}
    GROUP BY parcel
)
SELECT first_carrier AS carrier, date_trunc('month', accepted_at)::DATE AS accepted_month, count(*) AS parcel_count,
    count(transit) AS delivered_parcels, sum(failures)::BIGINT AS failed_attempts,
    avg((failures = 0)::INT) FILTER (transit IS NOT NULL) AS first_attempt_rate,
    median(transit) AS median_transit_hours, quantile_cont(transit, 0.9) AS p90_transit_hours
FROM parcels
WHERE accepted_at IS NOT NULL
GROUP BY ALL
