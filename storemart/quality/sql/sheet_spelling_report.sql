SELECT tab, cell, typed_value, cleaned_value, count(*) AS row_count, min(row_no) AS first_row_no
FROM (
    SELECT 'ops_zone_master' AS tab, 'county' AS cell, t.county AS typed_value, e.county AS cleaned_value, row_no
    FROM ops_zone_master AS t JOIN {{zone_entries}} AS e USING (row_no)
    UNION ALL
    SELECT 'ops_zone_master', 'active', active, is_active::VARCHAR, row_no
    FROM ops_zone_master JOIN {{zone_entries}} USING (row_no)
    UNION ALL
    SELECT 'ops_driver_roster', 'status', t.status, e.status, row_no
    FROM ops_driver_roster AS t JOIN {{stg_ops_driver_roster}} AS e USING (row_no)
    UNION ALL
    SELECT 'ops_vehicle_log', 'description', description, vehicle_type, row_no
    FROM ops_vehicle_log JOIN {{stg_ops_vehicle_log}} USING (row_no)
)
GROUP BY ALL
