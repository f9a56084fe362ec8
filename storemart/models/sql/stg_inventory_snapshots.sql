SELECT * EXCLUDE (loaded_at) FROM raw_inventory_snapshots
