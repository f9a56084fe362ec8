SELECT fact, partition_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM (
    SELECT 'fct_orders' AS fact, order_date AS partition_date, order_id FROM raw_orders
    UNION ALL SELECT 'fct_order_items', order_date, order_id FROM {{fct_order_items}}
    UNION ALL SELECT 'fct_deliveries', delivered_at::DATE, order_id FROM raw_deliveries
)
GROUP BY ALL
