WITH bins AS (
    SELECT k::INT AS bin_no, if(k > 0, 50 * (k - 1), NULL)::DECIMAL(18,2) AS lower_bound,
        if(k < 21, 50 * k, NULL)::DECIMAL(18,2) AS upper_bound
    FROM range(22) numbers(k)
)
SELECT bins.*, count(value) AS order_count, coalesce(sum(value), 0)::DECIMAL(18,2) AS revenue
FROM bins LEFT JOIN (SELECT sum(net) AS value FROM {{current_lines}} GROUP BY order_id)
    ON coalesce(value >= lower_bound, true) AND coalesce(value < upper_bound, true)
GROUP BY ALL
