-- An intermediate model or published view has the rows of one mart, and so its results.
WITH marts AS MATERIALIZED {{mart_check_report}},
twins (twin, model, checked_columns) AS (
    VALUES ('int_order_totals', 'fct_orders', ['order_id']),
        ('int_delivery_times', 'fct_deliveries', ['delivery_id']),
        ('int_supplier_lead_times', 'fct_supplier_orders', ['supplier_order_id']),
        ('int_inventory_movements', 'fct_inventory_snapshots', ['snapshot_date', 'product_id', 'warehouse_id']),
        ('published_daily_metrics', 'metrics_daily', ['metric_date'])
)
SELECT * FROM {{staging_check_report}}
UNION ALL
SELECT * FROM marts
UNION ALL
SELECT twin, check_name, column_name, failures, status
FROM marts JOIN twins USING (model)
WHERE check_name IN ('unique', 'not_null') AND list_contains(checked_columns, column_name)
