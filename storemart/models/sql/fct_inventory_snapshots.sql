SELECT
    * EXCLUDE (loaded_at),
    lag(qty_on_hand) OVER series AS prev_qty_on_hand,
    qty_on_hand - prev_qty_on_hand AS qty_change_day,
    (qty_available <= 0) IS TRUE AS stockout_flag
FROM raw_inventory_snapshots
WINDOW series AS (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date NULLS FIRST, loaded_at)
