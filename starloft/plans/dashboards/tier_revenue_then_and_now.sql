WITH tiers AS (
    SELECT customer_id, changed_at, [if(is_deleted, 'Unknown', tier)] AS found
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), looked_up AS (
    SELECT l.*,
        (SELECT arg_max(found, changed_at) FROM tiers t WHERE t.customer_id = l.customer_id AND changed_at <= l.ordered_at) AS at_order,
        (SELECT arg_max(found, changed_at) FROM tiers t WHERE t.customer_id = l.customer_id) AS today
    FROM {{current_lines}} l
)
SELECT year(ordered_at)::INT AS order_year, coalesce(at_order, ['Unknown'])[1] AS tier_then,
    coalesce(today, ['Unknown'])[1] AS tier_now, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    sum(net)::DECIMAL(18,2) AS revenue
FROM looked_up
GROUP BY ALL
