SELECT
    product_id,
    category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS revenue_rank,
    product_name,
    units,
    revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0)::DOUBLE AS revenue_share
FROM raw_products
JOIN (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_total), 0) AS revenue
    FROM {{latest_lines}} JOIN {{latest_orders}} USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
) USING (product_id)
QUALIFY revenue_rank <= 10
