SELECT
    order_date AS metric_date,
    count(*) AS total_orders,
    coalesce(sum(gross_amount), 0) AS gmv,
    coalesce(sum(o.net_revenue), 0) AS net_revenue,
    coalesce(sum(discount_amount), 0) AS total_discount,
    coalesce(sum(delivery_fee), 0) AS total_delivery_fees,
    sum(item_count)::BIGINT AS total_items,
    sum(total_quantity)::BIGINT AS total_units,
    sum(gross_margin) AS total_gross_margin,
    sum(o.net_revenue)::DOUBLE / count(*) AS average_order_value
FROM {{fct_orders}} AS o
WHERE order_status = 'delivered'
GROUP BY ALL
