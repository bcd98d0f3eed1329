-- Every row of the sales export with its net amount, order day and order month.
SELECT *,
    round(coalesce(quantity, 0)::DECIMAL(20,0) * coalesce(unit_price, 0) * (1 - coalesce(discount, 0)), 2)::DECIMAL(18,2) AS net,
    ordered_at::DATE AS order_date,
    date_trunc('month', ordered_at)::DATE AS order_month
FROM sales_flat
