WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM raw_customers
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date) AS months_since_signup,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention_rate,
    coalesce(sum(net_revenue), 0) AS net_revenue
FROM {{latest_orders}} JOIN members USING (customer_id)
WHERE order_status = 'delivered' AND order_date >= cohort_month
GROUP BY cohort_month, months_since_signup, cohort_size
