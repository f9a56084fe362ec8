WITH fleet (priority, keyword, label) AS (
    VALUES (1, 'hiace', 'Toyota Hiace'), (2, 'npr', 'Isuzu NPR'), (3, 'canter', 'Mitsubishi Canter'),
        (4, 'nv200', 'Nissan NV200'), (5, 'probox', 'Toyota Probox'), (6, 'carry', 'Suzuki Carry'), (7, '', 'Unknown')
)
SELECT
    row_no,
    upper(regexp_replace(cell[1], '[[:^alnum:]]', '', 'g')) AS vehicle_reg,
    (SELECT arg_min(label, priority) FROM fleet WHERE contains(lower(cell[2]), keyword)) AS vehicle_type,
    cell[2] AS description_raw,
    parsed_date AS last_service_date,
    cost_kes,
    nullif(cell[5], '') AS remarks
FROM {{trimmed_cells}}
JOIN {{parse_mixed_dates}} USING (tab, row_no)
JOIN {{parse_amounts}} USING (row_no)
WHERE tab = 'ops_vehicle_log' AND vehicle_reg <> '' AND NOT starts_with(vehicle_reg, 'VEHICLE')
