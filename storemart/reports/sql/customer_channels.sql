SELECT
    acquisition_channel,
    count(*) AS customer_count,
    row_number() OVER (ORDER BY count(*) DESC, acquisition_channel NULLS LAST) AS size_rank
FROM raw_customers
GROUP BY acquisition_channel
