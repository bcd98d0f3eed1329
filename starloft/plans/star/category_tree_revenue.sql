WITH RECURSIVE chains AS (
    SELECT category_id AS member, category_id AS reached, parent_id, [category_id] AS path FROM categories
    UNION ALL
    SELECT member, above.category_id, above.parent_id, list_append(path, above.category_id)
    FROM chains JOIN categories above ON above.category_id = chains.parent_id AND NOT list_contains(path, above.category_id)
), roots AS (
    SELECT member AS category_id, reached AS root_id, (len(path) - 1)::INT AS depth
    FROM chains ANTI JOIN categories ON category_id = chains.parent_id
), subtrees AS (
    SELECT reached AS category_id, count(*) AS subtree_size,
        coalesce(sum(revenue) FILTER (member = reached), 0)::DECIMAL(18,2) AS own_revenue,
        coalesce(sum(revenue), 0)::DECIMAL(18,2) AS subtree_revenue
    FROM chains LEFT JOIN (SELECT category_id AS member, sum(net) AS revenue FROM {{current_lines}} GROUP BY 1) USING (member)
    GROUP BY reached
)
SELECT category_id, root_id, depth, subtree_size, own_revenue, subtree_revenue
FROM subtrees LEFT JOIN roots USING (category_id)
