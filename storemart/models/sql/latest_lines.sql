SELECT DISTINCT * FROM raw_order_items
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_item_id)
