SELECT
    *,
    row_number() OVER ranking AS revenue_rank,
    (sum(net_revenue) OVER ranking)::DOUBLE / nullif(sum(net_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT
        c.customer_id,
        segment,
        count(order_id) AS order_count,
        coalesce(sum(net_revenue), 0) AS net_revenue,
        max(order_date) AS last_order_date,
        DATE '2026-10-01' - max(order_date) AS recency_days
    FROM raw_customers AS c
    LEFT JOIN {{latest_orders}} AS o
        ON o.customer_id = c.customer_id AND order_status = 'delivered' AND order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY net_revenue DESC, customer_id)
