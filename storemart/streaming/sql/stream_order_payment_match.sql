SELECT DISTINCT order_id, payment_id, order_timestamp, paid_at, amount,
    date_sub('second', order_timestamp, paid_at) AS seconds_to_pay
FROM raw_orders JOIN raw_payments USING (order_id)
WHERE status = 'paid' AND paid_at BETWEEN order_timestamp AND order_timestamp + INTERVAL 60 MINUTE
