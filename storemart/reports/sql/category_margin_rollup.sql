WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month, category, order_id, quantity, line_total, l.unit_cost
    FROM {{latest_lines}} AS l
    JOIN {{latest_orders}} USING (order_id)
    LEFT JOIN raw_products USING (product_id)
    WHERE order_status = 'delivered' AND order_date IS NOT NULL
)
SELECT
    grain,
    month,
    category,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_total), 0) AS revenue,
    revenue - coalesce(sum(quantity * unit_cost), 0) AS gross_margin,
    gross_margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate
FROM (
    SELECT 'category' AS grain, * FROM sold
    UNION ALL BY NAME SELECT 'month' AS grain, * EXCLUDE (category) FROM sold
    UNION ALL BY NAME SELECT 'total' AS grain, * EXCLUDE (month, category) FROM sold
)
GROUP BY grain, month, category
