SELECT order_item_id, order_id, l.product_id, quantity, l.warehouse_id, order_date, order_status, snapshot_date,
    qty_available
FROM (SELECT * EXCLUDE (loaded_at) FROM {{latest_lines}} JOIN {{latest_orders}} USING (order_id)) AS l
ASOF JOIN {{latest_snapshots}} AS s
    ON s.product_id = l.product_id AND s.warehouse_id = l.warehouse_id AND s.snapshot_date < l.order_date
WHERE qty_available <= 0
