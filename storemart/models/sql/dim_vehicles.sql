SELECT
    vehicle_reg,
    max(vehicle_type) AS vehicle_type,
    count(*) AS service_count,
    min(s.last_service_date) AS first_service_date,
    max(s.last_service_date) AS last_service_date,
    any_value(cost_kes ORDER BY s.last_service_date DESC NULLS LAST, cost_kes DESC) AS last_service_cost_kes,
    sum(cost_kes) AS total_cost_kes
FROM {{stg_ops_vehicle_log}} AS s
GROUP BY ALL
