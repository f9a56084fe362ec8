SELECT order_id, order_date, order_status, net_revenue,
    gross_amount::DECIMAL(38, 2) + delivery_fee - discount_amount AS expected_net_revenue
FROM {{latest_orders}}
WHERE net_revenue NOT BETWEEN expected_net_revenue - 0.01 AND expected_net_revenue + 0.01
