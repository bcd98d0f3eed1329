WITH RECURSIVE owned AS (
    SELECT supplier_id, if(parent_id IS NULL, 'complete', 'missing_owner') AS chain_status, supplier_id AS owner_id, 0 AS depth
    FROM supplier_register own ANTI JOIN supplier_register above ON above.supplier_id = own.parent_id
    UNION ALL
    SELECT below.supplier_id, chain_status, owner_id, depth + 1
    FROM owned JOIN supplier_register below ON below.parent_id = owned.supplier_id
)
SELECT supplier_id, coalesce(chain_status, 'cycle') AS chain_status, owner_id, depth, group_size
FROM supplier_register
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY owner_id) AS group_size FROM owned) USING (supplier_id)
