SELECT
    md5(driver_name_raw) AS driver_id,
    driver_name_raw AS driver_name,
    any_value(phone_e164 ORDER BY roster_date DESC NULLS LAST, phone_e164 DESC) AS phone_e164,
    count(*) AS roster_assignments,
    count(*) FILTER (status = 'active') AS active_assignments,
    min(roster_date) AS first_assignment,
    max(roster_date) AS last_assignment
FROM {{stg_ops_driver_roster}}
GROUP BY ALL
