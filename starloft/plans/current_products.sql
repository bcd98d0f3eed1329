-- Each product's latest snapshot, once.
SELECT * FROM product_snapshots
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC) = 1
