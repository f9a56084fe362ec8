SELECT
    supplier_id,
    supplier_name,
    lead_time_days,
    count(supplier_order_id) AS purchase_orders,
    count(supplier_order_id) FILTER (received_at IS NULL) AS open_orders,
    sum(received_qty) FILTER (fillable) / sum(ordered_qty) FILTER (fillable) AS fill_rate,
    avg(days) AS avg_lead_days,
    median(days::DOUBLE) AS median_lead_days,
    count(*) FILTER (days > lead_time_days) AS late_orders
FROM raw_suppliers
LEFT JOIN (
    SELECT DISTINCT
        *,
        received_at::DATE - ordered_at::DATE AS days,
        received_qty IS NOT NULL AND ordered_qty > 0 AS fillable
    FROM raw_supplier_orders
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY supplier_order_id)
) USING (supplier_id)
GROUP BY ALL
