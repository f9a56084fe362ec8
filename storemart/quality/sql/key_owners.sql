-- The export that each single-column key identifies a row of.
SELECT key AS column_name, 'raw_' || replace(replace(key, 'y_id', 'ies'), '_id', 's') AS owner
FROM unnest([
    'supplier_id', 'product_id', 'customer_id', 'order_id', 'order_item_id', 'payment_id', 'delivery_id',
    'supplier_order_id'
]) AS keys (key)
