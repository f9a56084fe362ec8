SELECT segment, acquisition_channel, count(*) AS customer_count FROM raw_customers GROUP BY ALL
