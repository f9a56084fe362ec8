SELECT * EXCLUDE (loaded_at) FROM {{timed_deliveries}}
