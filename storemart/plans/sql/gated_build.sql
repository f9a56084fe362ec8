WITH failing AS MATERIALIZED (
    SELECT model FROM (FROM {{staging_check_report}} UNION ALL FROM {{mart_check_report}}) WHERE status = 'fail'
),
needs (mart, models) AS (
    VALUES
        ('fct_orders', ['stg_orders', 'stg_order_items']),
        ('fct_order_items', ['stg_orders', 'stg_order_items']),
        ('fct_deliveries', ['stg_deliveries']),
        ('fct_inventory_snapshots', ['stg_inventory_snapshots']),
        ('fct_supplier_orders', ['stg_supplier_orders']),
        ('dim_customers', ['stg_customers']),
        ('dim_suppliers', ['stg_suppliers']),
        ('dim_products', ['stg_products', 'stg_suppliers']),
        ('dim_warehouses', ['stg_orders']),
        ('dim_delivery_zones', ['stg_ops_zone_master']),
        ('dim_drivers', ['stg_ops_driver_roster', 'stg_ops_zone_master']),
        ('dim_vehicles', ['stg_ops_vehicle_log']),
        ('dim_dates', []),
        ('metrics_daily', [
            'stg_orders', 'stg_order_items', 'stg_deliveries', 'stg_inventory_snapshots',
            'fct_orders', 'fct_deliveries', 'fct_inventory_snapshots'
        ]),
        ('mart_health', [
            'stg_orders', 'stg_order_items', 'stg_deliveries', 'stg_inventory_snapshots',
            'fct_orders', 'fct_deliveries', 'fct_inventory_snapshots', 'fct_order_items', 'metrics_daily'
        ])
),
counted AS (
    SELECT
        mart,
        (SELECT count(*) FROM failing WHERE list_contains(models, model)) AS upstream,
        (SELECT count(*) FROM failing WHERE list_contains(models, model) AND model LIKE 'stg%') AS in_staging,
        (SELECT count(*) FROM failing WHERE model = mart) AS own
    FROM needs
)
SELECT
    mart,
    CASE WHEN upstream > 0 THEN 'skipped' WHEN own > 0 THEN 'failed' ELSE 'published' END AS status,
    in_staging AS failed_staging_checks,
    if(upstream + own = 0, row_count, NULL) AS row_count
FROM counted JOIN {{build_marts}} USING (mart)
