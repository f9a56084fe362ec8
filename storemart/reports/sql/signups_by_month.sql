SELECT date_trunc('month', signup_date)::DATE AS month, count(*) AS signups
FROM raw_customers
WHERE signup_date >= DATE '2024-10-01'
GROUP BY ALL
