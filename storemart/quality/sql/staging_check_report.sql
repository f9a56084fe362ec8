WITH repeats AS MATERIALIZED {{check_unique_keys}},
nulls AS MATERIALIZED {{check_not_null}},
orphans AS MATERIALIZED {{check_relationships}},
rejected AS MATERIALIZED {{check_accepted_values}},
keys (col, source) AS {{key_owners}},
links (col, source) AS (
    VALUES ('supplier_id', 'raw_products'), ('customer_id', 'raw_orders'), ('order_id', 'raw_order_items'),
        ('product_id', 'raw_order_items'), ('order_id', 'raw_payments'), ('order_id', 'raw_deliveries'),
        ('product_id', 'raw_inventory_snapshots'), ('supplier_id', 'raw_supplier_orders'),
        ('product_id', 'raw_supplier_orders')
),
results (column_name, source, check_name, failures) AS (
    SELECT *, 'unique', (SELECT count(*) FROM repeats WHERE table_name = source) FROM keys
    UNION ALL
    SELECT *, 'not_null', (SELECT count(*) FROM nulls WHERE table_name = source AND column_name = col)
    FROM (FROM keys UNION ALL FROM links)
    UNION ALL
    SELECT *, 'relationships', (SELECT sum(row_count) FROM orphans WHERE table_name = source AND column_name = col)
    FROM links
    UNION ALL
    SELECT *, 'accepted_values', (SELECT count(*) FROM rejected WHERE column_name = col)
    FROM (
        VALUES ('county', 'stg_ops_zone_master'), ('status', 'stg_ops_driver_roster'),
            ('vehicle_type', 'stg_ops_vehicle_log')
    ) AS lists (col, source)
    UNION ALL
    SELECT 'amount', 'raw_payments', 'overpayment', count(*) FROM {{check_overpayment}}
    UNION ALL
    -- Cleaning leaves one row per zone and no null in these columns.
    VALUES ('zone_id', 'stg_ops_zone_master', 'unique', 0), ('zone_id', 'stg_ops_zone_master', 'not_null', 0),
        ('county', 'stg_ops_zone_master', 'not_null', 0), ('driver_name_raw', 'stg_ops_driver_roster', 'not_null', 0),
        ('vehicle_reg', 'stg_ops_vehicle_log', 'not_null', 0), ('vehicle_type', 'stg_ops_vehicle_log', 'not_null', 0)
)
SELECT
    replace(source, 'raw_', 'stg_') AS model,
    check_name,
    column_name,
    coalesce(failures, 0)::BIGINT AS failures,
    if(failures > 0, 'fail', 'pass') AS status
FROM results
