WITH segments AS {{customer_segments}}, channels AS {{customer_channels}}
SELECT
    (SELECT count(*) FROM raw_customers) AS total_customers,
    (SELECT count(*) FROM segments) AS segment_count,
    (SELECT segment FROM segments WHERE size_rank = 1) AS top_segment,
    (SELECT coalesce(max(customer_count), 0) FROM segments) AS top_segment_count,
    (SELECT acquisition_channel FROM channels WHERE size_rank = 1) AS top_channel,
    (SELECT coalesce(max(customer_count), 0) FROM channels) AS top_channel_count,
    coalesce((SELECT signups FROM {{signups_by_month}} ORDER BY month DESC LIMIT 1), 0) AS latest_month_signups
