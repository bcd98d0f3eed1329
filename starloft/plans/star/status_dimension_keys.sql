SELECT year(received_at)::INT AS load_year, k.status, k.channel, k.payment, k.returned, count(*) AS row_count, status_key
FROM sales_flat s JOIN {{status_keys}} k
    ON (s.status, s.channel, s.payment, s.returned) IS NOT DISTINCT FROM (k.status, k.channel, k.payment, k.returned)
GROUP BY ALL
