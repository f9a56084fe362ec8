WITH listed AS (SELECT zone_id AS id FROM {{dim_delivery_zones}})
SELECT *, (SELECT id FROM listed WHERE id = regexp_replace(upper(zone_id), '^ZN', 'Z')) AS listed_as
FROM (
    SELECT 'raw_orders' AS table_name, delivery_zone_id AS zone_id, count(*) AS row_count FROM raw_orders GROUP BY ALL
    UNION ALL
    SELECT 'raw_deliveries', zone_id, count(*) FROM raw_deliveries GROUP BY ALL
)
WHERE zone_id IS NOT NULL AND regexp_replace(zone_id, '^ZN', 'Z') NOT IN (FROM listed)
