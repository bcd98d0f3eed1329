WITH listings AS (
    SELECT DISTINCT product_id, snapshot_date, list_price, unit_cost, dense_rank() OVER (ORDER BY snapshot_date) AS snapshot_no
    FROM product_snapshots
), runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY product_id, list_price, unit_cost ORDER BY snapshot_no) AS run
    FROM listings
), periods AS (
    SELECT product_id, list_price, unit_cost, run, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_date,
        count(*)::INT AS snapshot_count
    FROM runs
    GROUP BY ALL
)
SELECT product_id, valid_from, (SELECT min(snapshot_date) FROM listings WHERE snapshot_date > last_date) AS valid_to,
    list_price, unit_cost, snapshot_count,
    (list_price - lag(list_price) OVER (PARTITION BY product_id ORDER BY valid_from))::DECIMAL(18,2) AS price_change
FROM periods
