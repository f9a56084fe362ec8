SELECT
    order_item_id, order_id, product_id, order_date, order_status, channel, customer_id,
    quantity, unit_price, unit_cost, line_total,
    (quantity * unit_cost)::DECIMAL(38, 2) AS line_cost,
    line_total - line_cost AS line_margin
FROM raw_order_items LEFT JOIN raw_orders USING (order_id)
