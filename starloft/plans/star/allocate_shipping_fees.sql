WITH weighed AS (
    SELECT line_id, order_id, net, greatest(max(shipping_fee) OVER whole_order, 0) AS order_fee,
        if(max(net) OVER whole_order > 0, greatest(net, 0)::DECIMAL(30,2) * 100, 1)::HUGEINT AS weight
    FROM {{current_lines}}
    WINDOW whole_order AS (PARTITION BY order_id)
), shares AS (
    SELECT *, (order_fee::DECIMAL(30,2) * 100)::HUGEINT AS fee_cents,
        fee_cents * weight // sum(weight) OVER whole_order AS cents,
        fee_cents * weight % sum(weight) OVER whole_order AS remainder
    FROM weighed
    WINDOW whole_order AS (PARTITION BY order_id)
)
SELECT line_id, order_id, net, order_fee::DECIMAL(18,2) AS order_fee,
    ((cents + (row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, line_id)
        <= fee_cents - sum(cents) OVER (PARTITION BY order_id))::INT)::BIGINT * 0.01)::DECIMAL(18,2) AS allocated_fee
FROM shares
