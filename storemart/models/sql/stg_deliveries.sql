SELECT * EXCLUDE (loaded_at, delivery_minutes, minutes_vs_promise, on_time_flag) FROM {{timed_deliveries}}
