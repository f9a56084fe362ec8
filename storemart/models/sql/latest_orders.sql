SELECT DISTINCT * FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)
