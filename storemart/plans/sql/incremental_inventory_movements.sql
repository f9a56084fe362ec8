WITH current_snapshots AS {{latest_snapshots}}
SELECT * FROM (
    WITH raw_inventory_snapshots AS (FROM current_snapshots)
    SELECT * FROM {{fct_inventory_snapshots}}
)
