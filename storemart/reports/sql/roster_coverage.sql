WITH zones AS (SELECT zone_id, upper(zone_name) AS zone_name FROM {{dim_delivery_zones}} WHERE zone_name <> '')
SELECT
    zone_name,
    work_date,
    count(DISTINCT driver_name_raw) AS active_drivers,
    count(delivery_id) AS deliveries,
    deliveries / nullif(active_drivers, 0) AS deliveries_per_driver
FROM (
    SELECT zone_raw AS zone_name, roster_date AS work_date, driver_name_raw
    FROM {{stg_ops_driver_roster}}
    WHERE status = 'active' AND zone_raw IN (SELECT zones.zone_name FROM zones)
    UNION ALL BY NAME
    SELECT zone_name, dispatch_at::DATE AS work_date, delivery_id FROM {{latest_deliveries}} JOIN zones USING (zone_id)
)
WHERE work_date IS NOT NULL
GROUP BY zone_name, work_date
