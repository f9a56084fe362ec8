SELECT delivery_id, order_id, order_timestamp, dispatch_at, delivered_at
FROM raw_deliveries JOIN raw_orders USING (order_id)
WHERE dispatch_at < order_timestamp OR delivered_at < dispatch_at
