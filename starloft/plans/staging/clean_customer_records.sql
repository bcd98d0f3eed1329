WITH squeezed AS (
    SELECT DISTINCT change_id, customer_id,
        nullif(trim(regexp_replace(COLUMNS('full_name|email|phone|birth_date|tier'), '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '') AS "\0"
    FROM customer_changes
    WHERE NOT is_deleted
)
SELECT change_id, customer_id, full_name,
    CASE WHEN regexp_full_match(email, '[^ @]+@[^ @]+') THEN lower(email) END AS email,
    CASE WHEN regexp_matches(phone, '(\d\D*){10}') THEN regexp_replace(phone, '\D', '', 'g') END AS phone,
    CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}') AND birth_date NOT LIKE '%0000%'
        THEN nullif(try_strptime(birth_date, ['%Y-%m-%d', '%d.%m.%Y'])::DATE, DATE '1900-01-01') END AS birth_date,
    coalesce(lower(tier), 'unknown') AS tier
FROM squeezed
