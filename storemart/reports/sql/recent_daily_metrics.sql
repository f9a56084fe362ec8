SELECT * FROM {{metrics_daily}} WHERE metric_date >= DATE '2026-07-03'
