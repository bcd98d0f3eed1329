-- The last positive rate fetched for each currency and day.
WITH usable AS (
    SELECT request_id, fetched_at, if(json_valid(body), body, '{}')::JSON AS document
    FROM fx_payloads
    WHERE http_status = 200
)
SELECT entry.key AS currency, try_cast(document ->> '$.date' AS DATE) AS quoted_on,
    try_cast(entry.value::VARCHAR AS DECIMAL(18,6)) AS rate
FROM usable, json_each(document, '$.rates') entry
WHERE json_type(document, '$.rates') = 'OBJECT'
    AND regexp_full_match(document ->> '$.date', '\d{4}-\d\d-\d\d') AND quoted_on IS NOT NULL
    AND entry.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast(entry.value AS DOUBLE) > 0
QUALIFY row_number() OVER (PARTITION BY currency, quoted_on ORDER BY fetched_at DESC, request_id DESC) = 1
