SELECT
    year(metric_date) AS year,
    strftime(metric_date, '%U')::BIGINT AS week,
    isodow(metric_date) >= 6 AS is_weekend,
    min(metric_date) AS first_date,
    count(*) AS trading_days,
    sum(total_orders)::BIGINT AS total_orders,
    sum(net_revenue) AS net_revenue,
    sum(deliveries_on_time) / nullif(sum(deliveries_delivered), 0) AS on_time_rate
FROM {{metrics_daily}}
WHERE metric_date IS NOT NULL
GROUP BY ALL
