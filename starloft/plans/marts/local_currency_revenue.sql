WITH quotes AS {{rate_quotes}}, converted AS (
    SELECT l.*, (SELECT arg_max(rate, quoted_on) FROM quotes
        WHERE quotes.currency = l.currency AND quoted_on BETWEEN l.order_date - 7 AND l.order_date) AS rate
    FROM {{located_lines}} l
)
SELECT order_month, currency, count(*) AS line_count, sum(net)::DECIMAL(18,2) AS revenue,
    count(*) - count(rate) AS unconverted_lines, sum(round(net::DECIMAL(20,2) * rate, 2))::DECIMAL(18,2) AS local_revenue
FROM converted
GROUP BY ALL
