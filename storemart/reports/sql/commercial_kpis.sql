SELECT
    coalesce(sum(gmv), 0) AS total_gmv,
    coalesce(sum(net_revenue), 0) AS total_net_revenue,
    coalesce(sum(total_units), 0)::BIGINT AS total_units,
    avg(average_order_value) AS avg_order_value
FROM {{recent_daily_metrics}}
