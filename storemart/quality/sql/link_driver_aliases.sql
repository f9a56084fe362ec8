WITH RECURSIVE uses AS (
    SELECT driver_name_raw AS name, phone_e164, count(*) AS n FROM {{stg_ops_driver_roster}} GROUP BY ALL
),
names AS (SELECT name, sum(n)::BIGINT AS n FROM uses GROUP BY ALL),
reached (driver_name, other) AS (
    SELECT name, name FROM names
    UNION
    SELECT driver_name, b.name FROM reached JOIN uses AS a ON a.name = other JOIN uses AS b USING (phone_e164)
)
SELECT
    driver_name,
    max(n) FILTER (other = driver_name) AS roster_assignments,
    first(other ORDER BY n DESC, other) AS main_name,
    count(*) AS group_names,
    sum(n)::BIGINT AS group_assignments
FROM reached JOIN names ON name = other
GROUP BY ALL
