SELECT * FROM {{stg_ops_zone_master}}
