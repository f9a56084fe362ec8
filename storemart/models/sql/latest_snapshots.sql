SELECT DISTINCT * FROM raw_inventory_snapshots
WHERE snapshot_date IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY snapshot_date, product_id, warehouse_id)
