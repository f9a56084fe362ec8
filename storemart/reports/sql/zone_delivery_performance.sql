SELECT
    zone_id,
    dispatch_at::DATE - dayofweek(dispatch_at)::INTEGER AS week_start,
    zone_name,
    county,
    dispatch_hub,
    count(*) AS attempts,
    count(*) FILTER (delivery_status = 'failed') AS failed,
    count(*) FILTER (arrived) AS completed,
    avg(on_time_flag::INTEGER) FILTER (arrived) AS on_time_rate,
    avg(delivery_minutes) FILTER (arrived) AS avg_delivery_minutes
FROM (SELECT *, delivery_status IN ('delivered', 'delivered_late') AS arrived FROM {{latest_deliveries}})
LEFT JOIN {{dim_delivery_zones}} USING (zone_id)
WHERE dispatch_at IS NOT NULL
GROUP BY ALL
