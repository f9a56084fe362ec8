SELECT o.* EXCLUDE (loaded_at), t.*, t.items_subtotal - t.items_cost AS gross_margin
FROM raw_orders AS o, LATERAL (
    SELECT
        count(*) AS item_count,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        coalesce(sum(line_total), 0) AS items_subtotal,
        coalesce(sum(quantity * unit_cost), 0) AS items_cost
    FROM raw_order_items AS l
    WHERE l.order_id = o.order_id
) AS t
