WITH current_orders AS {{latest_orders}}, current_lines AS {{latest_lines}}
SELECT * FROM (
    WITH raw_orders AS (FROM current_orders), raw_order_items AS (FROM current_lines)
    SELECT * FROM {{fct_orders}}
)
