WITH early_orders AS (FROM raw_orders WHERE loaded_at < TIMESTAMP '2026-09-01'),
early_lines AS (FROM raw_order_items WHERE loaded_at < TIMESTAMP '2026-09-01'),
early_deliveries AS (FROM raw_deliveries WHERE loaded_at < TIMESTAMP '2026-09-01'),
early_snapshots AS (FROM raw_inventory_snapshots WHERE loaded_at < TIMESTAMP '2026-09-01'),
at_close AS (
    WITH raw_orders AS (FROM early_orders), raw_order_items AS (FROM early_lines),
        raw_deliveries AS (FROM early_deliveries), raw_inventory_snapshots AS (FROM early_snapshots)
    SELECT * FROM {{metrics_daily}}
)
SELECT
    metric_date,
    coalesce(o.total_orders, 0) AS old_total_orders,
    coalesce(n.total_orders, 0) AS new_total_orders,
    coalesce(o.net_revenue, 0) AS old_net_revenue,
    coalesce(n.net_revenue, 0) AS new_net_revenue,
    coalesce(o.total_gross_margin, 0) AS old_total_gross_margin,
    coalesce(n.total_gross_margin, 0) AS new_total_gross_margin,
    coalesce(o.deliveries_delivered, 0) AS old_deliveries_delivered,
    coalesce(n.deliveries_delivered, 0) AS new_deliveries_delivered,
    coalesce(o.stockout_products, 0) AS old_stockout_products,
    coalesce(n.stockout_products, 0) AS new_stockout_products
FROM at_close AS o FULL JOIN {{metrics_daily}} AS n USING (metric_date)
WHERE metric_date < DATE '2026-09-01'
    AND (old_total_orders, old_net_revenue, old_total_gross_margin, old_deliveries_delivered, old_stockout_products)
        <> (new_total_orders, new_net_revenue, new_total_gross_margin, new_deliveries_delivered, new_stockout_products)
