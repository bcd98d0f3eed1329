WITH quotes AS {{rate_quotes}}, calendar AS (
    SELECT unnest(generate_series(min(quoted_on), max(quoted_on), INTERVAL 1 DAY))::DATE AS rate_date FROM quotes
)
SELECT currency, rate_date, arg_max(rate, quoted_on) AS rate, max(quoted_on) AS quoted_on
FROM calendar JOIN quotes ON quoted_on <= rate_date
GROUP BY 1, 2
