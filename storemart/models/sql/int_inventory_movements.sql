SELECT * FROM {{fct_inventory_snapshots}}
