WITH effective AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), borders AS (
    SELECT * FROM effective
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER in_time
        OR city_id IS DISTINCT FROM lag(city_id) OVER in_time OR tier IS DISTINCT FROM lag(tier) OVER in_time
)
SELECT customer_id, changed_at AS valid_from,
    (SELECT min(changed_at) FROM borders later WHERE later.customer_id = b.customer_id AND later.changed_at > b.changed_at) AS valid_to,
    row_number() OVER (PARTITION BY customer_id ORDER BY changed_at)::INT AS version_no, city_id, tier,
    changed_at = (SELECT max(changed_at) FROM borders own WHERE own.customer_id = b.customer_id) AS is_current,
    sha256(concat('customer|', length(customer_id::VARCHAR), ':', customer_id, '|', length(changed_at::VARCHAR), ':', changed_at))[:32] AS customer_key
FROM borders b
WHERE NOT is_deleted
