WITH counts AS {{latest_snapshots}}
SELECT
    product_id,
    warehouse_id,
    max(snapshot_date) AS last_snapshot_date,
    arg_max(qty_available, snapshot_date) AS qty_available,
    min(snapshot_date) AS out_since,
    count(*) AS snapshots_out
FROM counts AS c
WHERE NOT EXISTS (
    FROM counts AS later
    WHERE later.product_id = c.product_id AND later.warehouse_id = c.warehouse_id
        AND later.snapshot_date >= c.snapshot_date AND (later.qty_available <= 0) IS NOT TRUE
)
GROUP BY ALL
