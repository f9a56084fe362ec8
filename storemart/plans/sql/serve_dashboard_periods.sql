SELECT
    period_days::BIGINT AS period_days,
    DATE '2026-10-01' - p.period_days AS from_date,
    count(metric_date) AS metric_days,
    coalesce(sum(m.total_orders), 0)::BIGINT AS total_orders,
    coalesce(sum(gmv), 0) AS total_gmv,
    coalesce(sum(net_revenue), 0) AS total_net_revenue,
    coalesce(sum(m.total_discount), 0) AS total_discount,
    coalesce(sum(m.total_delivery_fees), 0) AS total_delivery_fees,
    coalesce(sum(m.total_units), 0)::BIGINT AS total_units,
    coalesce(sum(m.total_gross_margin), 0) AS total_gross_margin,
    avg(average_order_value) AS avg_order_value,
    avg(on_time_delivery_rate) AS avg_on_time_rate,
    avg(m.avg_delivery_minutes) AS avg_delivery_minutes,
    avg(stockout_products) AS avg_stockouts,
    coalesce(sum(m.total_gross_margin)::DOUBLE / nullif(sum(net_revenue), 0)::DOUBLE, 0) AS margin_pct
FROM (VALUES (7), (30), (90), (365)) AS p (period_days)
LEFT JOIN {{metrics_daily}} AS m ON metric_date >= DATE '2026-10-01' - p.period_days
GROUP BY p.period_days
