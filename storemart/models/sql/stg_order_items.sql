SELECT * EXCLUDE (loaded_at) FROM raw_order_items
