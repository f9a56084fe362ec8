SELECT
    product_id,
    warehouse_id,
    snapshot_date,
    qty_available,
    coalesce(units, 0)::BIGINT AS units_28d,
    CASE WHEN units > 0 THEN 28 * if(qty_available < 0, 0, qty_available) / units END AS days_of_cover,
    lead_time_days,
    (days_of_cover < lead_time_days) IS TRUE AS reorder_flag
FROM (
    SELECT * FROM {{latest_snapshots}}
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id, warehouse_id)
)
LEFT JOIN (
    SELECT product_id, warehouse_id, sum(quantity) AS units
    FROM {{latest_lines}} JOIN {{latest_orders}} USING (order_id)
    WHERE order_status = 'delivered' AND order_date BETWEEN DATE '2026-09-03' AND DATE '2026-09-30'
    GROUP BY ALL
) USING (product_id, warehouse_id)
LEFT JOIN raw_products USING (product_id)
LEFT JOIN raw_suppliers USING (supplier_id)
