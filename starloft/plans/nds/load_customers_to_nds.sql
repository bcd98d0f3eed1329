SELECT customer_id, change_id, changed_at, full_name, email, phone, city_id, tier,
    min(changed_at) OVER (PARTITION BY customer_id) AS first_changed_at
FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
