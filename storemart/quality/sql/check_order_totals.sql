SELECT
    order_id,
    items_subtotal,
    (SELECT sum(line_total) FROM {{fct_order_items}} AS l WHERE l.order_id = o.order_id) AS summed_line_total
FROM {{fct_orders}} AS o
WHERE abs(items_subtotal) * ((SELECT count(*) FROM raw_orders AS r WHERE r.order_id = o.order_id) - 1) > 0.01
