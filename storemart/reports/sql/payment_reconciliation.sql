WITH payments AS (
    SELECT DISTINCT * FROM raw_payments QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY payment_id)
)
SELECT
    coalesce(o.order_id, p.order_id) AS order_id,
    coalesce(max(net_revenue) FILTER (order_status = 'delivered'), 0)::DECIMAL(38, 2) AS amount_due,
    count(payment_id) AS paid_count,
    coalesce(sum(amount), 0) AS paid_total,
    paid_total - amount_due AS balance,
    CASE
        WHEN count(o.order_id) = 0 THEN 'no_order'
        WHEN balance BETWEEN -0.01 AND 0.01 THEN 'settled'
        WHEN balance > 0 THEN 'overpaid'
        WHEN paid_count = 0 THEN 'unpaid'
        ELSE 'underpaid'
    END AS outcome
FROM {{latest_orders}} AS o
FULL JOIN (SELECT * FROM payments WHERE status = 'paid' AND order_id IS NOT NULL) AS p ON o.order_id = p.order_id
GROUP BY coalesce(o.order_id, p.order_id)
