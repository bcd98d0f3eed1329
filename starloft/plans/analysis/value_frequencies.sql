WITH cells AS (
    SELECT unnest(['segment', 'channel', 'payment', 'status', 'brand']) AS column_name,
        unnest([segment, channel, payment, status, brand]) AS column_value, year(ordered_at)::INT AS order_year
    FROM {{current_lines}}
    WHERE ordered_at IS NOT NULL
), shares AS (
    SELECT column_name, column_value, order_year, count(*) AS line_count,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, order_year) AS share
    FROM cells
    GROUP BY 1, 2, 3
)
SELECT this.*,
    CASE WHEN this.order_year - 1 IN (SELECT order_year FROM shares) THEN coalesce(earlier.share, 0) END AS previous_share
FROM shares this LEFT JOIN shares earlier ON earlier.column_name = this.column_name
    AND earlier.column_value IS NOT DISTINCT FROM this.column_value AND earlier.order_year = this.order_year - 1
