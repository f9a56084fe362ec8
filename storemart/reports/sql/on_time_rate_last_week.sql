SELECT
    count(*) AS deliveries_delivered,
    count(*) FILTER (on_time_flag) AS deliveries_on_time,
    avg(on_time_flag::INTEGER) AS on_time_rate
FROM {{timed_deliveries}}
WHERE delivery_status IN ('delivered', 'delivered_late')
    AND delivered_at::DATE BETWEEN DATE '2026-09-24' AND DATE '2026-10-01'
