SELECT * EXCLUDE (loaded_at) FROM raw_inventory_snapshots WHERE least(qty_on_hand, qty_reserved, qty_available) < 0
