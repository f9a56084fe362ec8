SELECT snapshot_date AS metric_date, count(*) FILTER (qty_available <= 0) AS stockout_products
FROM raw_inventory_snapshots
GROUP BY ALL
