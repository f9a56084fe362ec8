SELECT
    delivered_at::DATE AS metric_date,
    count(*) AS deliveries_delivered,
    count(*) FILTER (on_time_flag) AS deliveries_on_time,
    avg(on_time_flag::INTEGER) AS on_time_delivery_rate,
    avg(delivery_minutes) AS avg_delivery_minutes
FROM {{timed_deliveries}}
WHERE delivery_status IN ('delivered', 'delivered_late')
GROUP BY ALL
