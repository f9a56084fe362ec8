SELECT * EXCLUDE (loaded_at) FROM raw_supplier_orders
