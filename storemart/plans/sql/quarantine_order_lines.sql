SELECT
    order_item_id,
    order_id,
    product_id,
    loaded_at,
    CASE
        WHEN loaded_at < max(loaded_at) OVER (PARTITION BY order_item_id) THEN 'superseded'
        WHEN row_number() OVER (PARTITION BY order_item_id, loaded_at) > 1 THEN 'copy'
        WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_reference'
        WHEN NOT EXISTS (FROM raw_orders AS o WHERE o.order_id = l.order_id) THEN 'unknown_order'
        WHEN NOT EXISTS (FROM raw_products AS p WHERE p.product_id = l.product_id) THEN 'unknown_product'
        ELSE 'accepted'
    END AS verdict
FROM raw_order_items AS l
