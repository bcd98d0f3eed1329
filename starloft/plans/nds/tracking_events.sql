-- Every event of the usable responses, and one row without an event for every item.
WITH usable AS (
    SELECT request_id, fetched_at, if(json_valid(body), body, '{}')::JSON AS document
    FROM api_payloads
    WHERE http_status = 200
), items AS (
    SELECT *, unnest(document -> '$.items[*]') AS item, generate_subscripts(document -> '$.items[*]', 1) AS item_no
    FROM usable
), listed AS (
    SELECT *, unnest(list_append(item -> '$.events[*]', NULL)) AS event FROM items
)
SELECT request_id, fetched_at, item_no,
    CASE WHEN json_type(document, '$.carrier') = 'VARCHAR' THEN document ->> '$.carrier' END AS carrier,
    CASE WHEN json_type(item, '$.parcel') = 'VARCHAR' THEN item ->> '$.parcel' END AS parcel,
    CASE WHEN json_type(item, '$.order_id') LIKE '%BIGINT' THEN try_cast(item ->> '$.order_id' AS BIGINT) END AS order_id,
    CASE WHEN json_type(event, '$.status') = 'VARCHAR' THEN event ->> '$.status' END AS status,
    CASE WHEN regexp_full_match(event ->> '$.at', '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(Z|[+-][01]\d:[0-5]\d)')
        THEN timezone('UTC', try_strptime(replace(event ->> '$.at', 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END AS event_at
FROM listed
