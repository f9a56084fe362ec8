SELECT warehouse_id, warehouse_id AS warehouse_name FROM raw_orders GROUP BY ALL
