-- Cleaning can give a vehicle no type outside its list.
SELECT 'stg_ops_zone_master' AS model, 'county' AS column_name, county AS bad_value, count(*) AS row_count
FROM {{stg_ops_zone_master}}
WHERE county NOT IN ('Nairobi', 'Kiambu')
GROUP BY county
UNION ALL
SELECT 'stg_ops_driver_roster', 'status', status, count(*)
FROM {{stg_ops_driver_roster}}
WHERE status NOT IN ('active', 'on_leave', 'sick', 'unknown')
GROUP BY status
