WITH sales AS (
    SELECT channel, order_date, sum(net_revenue) AS amount
    FROM {{latest_orders}}
    WHERE order_status = 'delivered' AND order_date IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (week_before), (revenue_7d - week_before)::DOUBLE / nullif(week_before, 0)::DOUBLE AS weekly_growth
FROM (
    SELECT
        channel,
        date_day,
        sum(if(date_day = order_date AND amount IS NOT NULL, amount, 0)) AS net_revenue,
        coalesce(sum(amount) FILTER (date_day - order_date BETWEEN 0 AND 6), 0) AS revenue_7d,
        coalesce(sum(amount) FILTER (date_day - order_date BETWEEN 0 AND 27), 0) AS revenue_28d,
        coalesce(sum(amount) FILTER (date_day - order_date BETWEEN 0 AND day(date_day) - 1), 0) AS month_to_date,
        sum(amount) FILTER (date_day - order_date BETWEEN 7 AND 13) AS week_before
    FROM (
        SELECT *, unnest(generate_series(DATE '2026-04-04', DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS date_day
        FROM sales
    )
    GROUP BY ALL
)
