SELECT metric_date, total_orders, net_revenue, on_time_delivery_rate
FROM {{metrics_daily}}
WHERE metric_date IS NOT NULL
ORDER BY net_revenue DESC, metric_date
LIMIT 100
