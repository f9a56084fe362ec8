SELECT tab, array_to_string(key, '|') AS key_text, count(*) AS row_count, min(row_no) AS first_row_no,
    max(row_no) AS last_row_no
FROM (
    SELECT 'ops_zone_master' AS tab, [zone_id] AS key, row_no FROM {{zone_entries}}
    UNION ALL
    SELECT 'ops_driver_roster', [roster_date::VARCHAR, driver_name_raw, zone_raw], row_no
    FROM {{stg_ops_driver_roster}}
    WHERE roster_date IS NOT NULL
    UNION ALL
    SELECT 'ops_vehicle_log', [vehicle_reg, last_service_date::VARCHAR], row_no
    FROM {{stg_ops_vehicle_log}}
    WHERE last_service_date IS NOT NULL
)
GROUP BY tab, key
HAVING count(*) > 1
