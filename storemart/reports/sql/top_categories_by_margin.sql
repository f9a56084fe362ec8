SELECT category, avg(unit_price - unit_cost) AS avg_margin FROM raw_products GROUP BY ALL
