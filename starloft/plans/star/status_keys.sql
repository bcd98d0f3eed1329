-- Every combination of line flags with its surrogate key.
SELECT DISTINCT status, channel, payment, returned,
    sha256('status|' || array_to_string(
        [coalesce(length(flag) || ':' || flag, '') FOR flag IN [status, channel, payment, returned::VARCHAR]], '|'
    )) AS status_key
FROM sales_flat
