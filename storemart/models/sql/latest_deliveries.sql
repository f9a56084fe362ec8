SELECT DISTINCT * FROM {{timed_deliveries}}
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY delivery_id)
