SELECT DISTINCT ON (zone_id) * EXCLUDE (row_no)
FROM {{zone_entries}}
ORDER BY zone_id, is_active IS NULL, zone_name, county, dispatch_hub, is_active
