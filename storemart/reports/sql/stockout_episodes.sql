WITH counts AS {{latest_snapshots}},
out_days AS (
    SELECT c.product_id, c.warehouse_id, c.snapshot_date AS day, before.qty_available AS day_before,
        after.qty_available AS day_after
    FROM counts AS c
    LEFT JOIN counts AS before ON before.product_id = c.product_id AND before.warehouse_id = c.warehouse_id
        AND before.snapshot_date = c.snapshot_date - 1
    LEFT JOIN counts AS after ON after.product_id = c.product_id AND after.warehouse_id = c.warehouse_id
        AND after.snapshot_date = c.snapshot_date + 1
    WHERE c.qty_available <= 0
)
SELECT e.product_id, e.warehouse_id, s.day AS start_date, e.day AS end_date, e.day - s.day + 1 AS days_out,
    e.day_after IS NOT NULL AS restocked
FROM (SELECT * FROM out_days WHERE (day_after <= 0) IS NOT TRUE) AS e
ASOF JOIN (SELECT * FROM out_days WHERE (day_before <= 0) IS NOT TRUE) AS s
    ON s.product_id = e.product_id AND s.warehouse_id = e.warehouse_id AND s.day <= e.day
