SELECT
    * EXCLUDE (loaded_at),
    received_at::DATE - ordered_at::DATE AS actual_lead_days,
    received_qty / nullif(ordered_qty, 0) AS fill_rate
FROM raw_supplier_orders
