SELECT
    category,
    count(*) AS product_count,
    avg(unit_price) AS avg_price,
    avg(unit_cost) AS avg_cost,
    avg(unit_price - unit_cost) AS avg_margin,
    row_number() OVER (ORDER BY avg(unit_price - unit_cost) DESC NULLS LAST, category NULLS LAST) AS margin_rank
FROM raw_products
GROUP BY category
