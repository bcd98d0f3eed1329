WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM customer_changes WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, regexp_replace(phone, '\D', '', 'g') AS digits FROM customer_changes WHERE length(digits) >= 10
), personal AS (
    SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM personal a JOIN personal b USING (contact)
), connected AS (
    SELECT customer_id, customer_id AS member FROM customer_changes
    UNION
    SELECT customer_id, other FROM connected JOIN links ON one = member
)
SELECT customer_id, min(member) AS master_id, count(*) AS member_count FROM connected GROUP BY ALL
