WITH latest AS (
    SELECT change_id, changed_at, city_id FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
), personal AS (
    SELECT * REPLACE (
        if(count(DISTINCT customer_id) OVER (PARTITION BY email) <= 20, email, NULL) AS email,
        if(count(DISTINCT customer_id) OVER (PARTITION BY phone) <= 20, phone, NULL) AS phone
    )
    FROM {{clean_customer_records}}
), members AS (
    SELECT * FROM personal JOIN latest USING (change_id) JOIN {{resolve_customer_identities}} USING (customer_id)
)
SELECT master_id, arg_max(COLUMNS('full_name|email|phone|birth_date|city_id'), (changed_at, change_id)),
    [name FOR name IN [
        if(count(DISTINCT members.full_name) > 1, 'full_name', NULL),
        if(count(DISTINCT members.email) > 1, 'email', NULL),
        if(count(DISTINCT members.phone) > 1, 'phone', NULL),
        if(count(DISTINCT members.birth_date) > 1, 'birth_date', NULL),
        if(count(DISTINCT members.city_id) > 1, 'city_id', NULL)
    ] IF name IS NOT NULL] AS disputed
FROM members
GROUP BY master_id
