SELECT
    coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
    avg(on_time_delivery_rate) AS avg_on_time_rate,
    avg(avg_delivery_minutes) AS avg_delivery_minutes,
    avg(stockout_products) AS avg_stockouts
FROM {{recent_daily_metrics}}
