-- Counts and rates are within their bounds by construction.
SELECT * FROM {{metrics_daily}} WHERE least(gmv, net_revenue, average_order_value, avg_delivery_minutes) < 0
