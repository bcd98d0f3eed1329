WITH changes AS (
    SELECT DISTINCT *, list_count([full_name, email, phone, birth_date]) AS personal FROM customer_changes
), last_changes AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), stored AS (
    SELECT 'staged_changes' AS table_name, customer_id, personal, NULL::DECIMAL(18,2) AS net FROM changes
    UNION ALL SELECT 'customers', customer_id, personal, NULL FROM last_changes WHERE NOT is_deleted
    UNION ALL SELECT 'staged_sales', customer_id, (note IS NOT NULL)::INT, net FROM (SELECT DISTINCT * FROM {{priced_revisions}})
    UNION ALL SELECT 'lines', customer_id, (note IS NOT NULL)::INT, net FROM {{current_lines}}
), requests AS (
    SELECT customer_id, min(requested_at) AS requested_at FROM erasure_requests GROUP BY customer_id
)
SELECT table_name, customer_id, requested_at, count(*) AS row_count,
    sum(if(requested_at IS NULL, personal, 0))::BIGINT AS personal_values,
    sum(if(requested_at IS NULL, 0, personal))::BIGINT AS erased_values, sum(net)::DECIMAL(18,2) AS revenue
FROM stored LEFT JOIN requests USING (customer_id)
GROUP BY table_name, customer_id, requested_at
