WITH calendar AS (
    SELECT unnest(generate_series(make_date(min(y), 1, 1), make_date(max(y), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT unnest([year(ordered_at), year(ship_date)]) AS y FROM sales_flat)
    UNION ALL SELECT NULL
)
SELECT coalesce(strftime(d, '%Y%m%d')::INT, -1) AS date_key, d AS calendar_date, year(d)::INT AS year_no,
    quarter(d)::INT AS quarter_no, month(d)::INT AS month_no, day(d)::INT AS day_no, isodow(d)::INT AS weekday_no,
    isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week, isodow(d) > 5 AS is_weekend, d = last_day(d) AS is_month_end
FROM calendar
