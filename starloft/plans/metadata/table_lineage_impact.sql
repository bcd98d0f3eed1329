WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(inputs) AS upstream, table_name AS downstream FROM load_log
), walks AS (
    SELECT upstream, downstream, 1 AS hops FROM links
    UNION
    SELECT walks.upstream, links.downstream, hops + 1
    FROM walks JOIN links ON links.upstream = walks.downstream
    WHERE hops < (SELECT count(DISTINCT downstream) FROM links)
)
SELECT upstream AS upstream_table, downstream AS downstream_table, min(hops) AS hops,
    EXISTS (FROM walks back WHERE back.upstream = w.downstream AND back.downstream = w.upstream) AS in_cycle,
    coalesce((SELECT last(status ORDER BY logged_at, entry_id) FROM load_log WHERE table_name = w.upstream) = 'failed', false)
        AS upstream_failed
FROM walks w
WHERE upstream <> downstream
GROUP BY upstream, downstream
