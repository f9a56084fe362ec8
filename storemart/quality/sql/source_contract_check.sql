-- One row per feed row and column, saying whether that value is null.
WITH cells AS (
    UNPIVOT (
        SELECT row_number() OVER () AS row_no, * FROM (
            SELECT 'raw_orders' AS table_name, loaded_at::DATE AS load_date, COLUMNS(*) IS NULL
            FROM raw_orders
            UNION ALL BY NAME
            SELECT 'raw_order_items' AS table_name, loaded_at::DATE AS load_date, COLUMNS(*) IS NULL
            FROM raw_order_items
            UNION ALL BY NAME
            SELECT 'raw_payments' AS table_name, loaded_at::DATE AS load_date, COLUMNS(*) IS NULL
            FROM raw_payments
            UNION ALL BY NAME
            SELECT 'raw_deliveries' AS table_name, loaded_at::DATE AS load_date, COLUMNS(*) IS NULL
            FROM raw_deliveries
            UNION ALL BY NAME
            SELECT 'raw_inventory_snapshots' AS table_name, loaded_at::DATE AS load_date, COLUMNS(*) IS NULL
            FROM raw_inventory_snapshots
            UNION ALL BY NAME
            SELECT 'raw_supplier_orders' AS table_name, loaded_at::DATE AS load_date, COLUMNS(*) IS NULL
            FROM raw_supplier_orders
        )
    )
    ON COLUMNS(* EXCLUDE (row_no, table_name, load_date)) INTO NAME name VALUE is_null
)
SELECT
    table_name,
    load_date,
    count(DISTINCT row_no) AS row_count,
    count(DISTINCT row_no) FILTER (broken) AS broken_rows,
    coalesce(string_agg(DISTINCT name, ',' ORDER BY name) FILTER (broken), '') AS broken_columns,
    if(broken_rows > 0, 'fail', 'pass') AS status
FROM (SELECT *, is_null AND name NOT IN ('paid_at', 'delivered_at', 'received_qty', 'received_at') AS broken FROM cells)
GROUP BY table_name, load_date
