SELECT
    segment,
    count(*) AS customer_count,
    count(*) / (SELECT count(*) FROM raw_customers) AS customer_share,
    row_number() OVER (ORDER BY count(*) DESC, segment NULLS LAST) AS size_rank
FROM raw_customers
GROUP BY segment
