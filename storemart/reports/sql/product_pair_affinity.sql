WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT order_id, product_id FROM {{latest_lines}})
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.holding AS orders_a,
    b.holding AS orders_b,
    count(*) / a.holding AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holding * b.holding) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 5
