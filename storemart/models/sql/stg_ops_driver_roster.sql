SELECT
    row_no,
    parsed_date AS roster_date,
    lower(cell[2]) AS driver_name_raw,
    phone_e164,
    upper(cell[4]) AS zone_raw,
    CASE lower(cell[5]) WHEN '' THEN 'unknown' WHEN 'on leave' THEN 'on_leave' ELSE lower(cell[5]) END AS status,
    cell[4] = '' OR upper(cell[4]) NOT IN (SELECT upper(zone_name) FROM {{stg_ops_zone_master}}) AS zone_unknown_flag
FROM {{trimmed_cells}}
JOIN {{parse_mixed_dates}} USING (tab, row_no)
JOIN {{normalize_phones}} USING (row_no)
WHERE tab = 'ops_driver_roster' AND lower(cell[2]) NOT IN ('', 'driver_name')
