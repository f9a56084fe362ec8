-- The first five cells of every row of the three tabs, without outer Unicode white space.
SELECT
    tab,
    row_no,
    list_transform(
        cells, lambda text: regexp_replace(coalesce(text, ''), '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')
    ) AS cell
FROM (
    SELECT 'ops_zone_master' AS tab, row_no, [zone_id, zone_name, county, dispatch_hub, active] AS cells
    FROM ops_zone_master
    UNION ALL
    SELECT 'ops_driver_roster', row_no, [date, driver_name, phone, zone, status] FROM ops_driver_roster
    UNION ALL
    SELECT 'ops_vehicle_log', row_no, [vehicle_reg, description, last_service, cost, remarks] FROM ops_vehicle_log
)
