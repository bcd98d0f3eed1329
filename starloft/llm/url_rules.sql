-- Each page's host and path, and the longest of URL_RULES that fits.
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id, if(contains(url, '://'), url[instr(url, '://') + 3:], '') AS rest,
        split_part(split_part(rest, '#', 1), '?', 1) AS place, split_part(place, '/', 1) AS written_host,
        translate(written_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        place[length(written_host) + 1:] AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
