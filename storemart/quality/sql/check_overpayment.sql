SELECT payment_id, order_id, amount AS paid_amount, net_revenue AS order_net_revenue
FROM raw_payments JOIN raw_orders USING (order_id)
WHERE status = 'paid' AND amount - net_revenue > 0.01
