SELECT
    zone_id,
    time_bucket(INTERVAL 15 MINUTE, delivered_at) AS window_start,
    count(*) AS deliveries_delivered,
    count(*) FILTER (on_time_flag) AS deliveries_on_time,
    avg(on_time_flag::INTEGER) AS on_time_rate
FROM (SELECT DISTINCT * FROM {{timed_deliveries}})
WHERE delivery_status IN ('delivered', 'delivered_late') AND delivered_at IS NOT NULL
GROUP BY ALL
