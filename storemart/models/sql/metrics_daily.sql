SELECT
    metric_date,
    coalesce(max(COLUMNS('^(total_.*|gmv|net_revenue)$')), 0),
    max(average_order_value) AS average_order_value,
    coalesce(max(COLUMNS('^deliveries_.*')), 0),
    max(COLUMNS(['on_time_delivery_rate', 'avg_delivery_minutes'])),
    coalesce(max(stockout_products), 0) AS stockout_products
FROM (
    SELECT 'orders' AS series, * FROM {{order_metrics_daily}}
    UNION ALL BY NAME
    SELECT 'deliveries' AS series, * FROM {{delivery_metrics_daily}}
    UNION ALL BY NAME
    SELECT 'stock' AS series, * FROM {{stockouts_daily}}
)
GROUP BY metric_date, if(metric_date IS NULL, series, '')
