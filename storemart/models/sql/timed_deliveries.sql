SELECT
    * EXCLUDE (loaded_at) REPLACE (if(starts_with(zone_id, 'ZN'), 'Z' || zone_id[3:], zone_id) AS zone_id),
    (epoch_us(delivered_at) - epoch_us(dispatch_at)) // 60000000 AS delivery_minutes,
    (epoch_us(delivered_at) - epoch_us(promised_at)) // 60000000 AS minutes_vs_promise,
    (delivered_at <= promised_at) IS TRUE AS on_time_flag,
    loaded_at
FROM raw_deliveries
