SELECT
    coalesce(sum(net_revenue), 0) AS total_net_revenue,
    coalesce(sum(discount_amount), 0) AS total_discount,
    coalesce(sum(delivery_fee), 0) AS total_delivery_fees,
    coalesce(sum(gross_margin), 0) AS total_gross_margin,
    if(total_net_revenue = 0, 0, total_gross_margin::DOUBLE / total_net_revenue::DOUBLE) AS margin_pct
FROM {{fct_orders}}
WHERE order_status = 'delivered' AND order_date >= DATE '2026-07-03'
