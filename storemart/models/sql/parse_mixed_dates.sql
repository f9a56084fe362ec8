SELECT tab, row_no, CASE WHEN year(moment) > 0 THEN moment::DATE END AS parsed_date
FROM (
    SELECT
        tab,
        row_no,
        if(tab = 'ops_driver_roster', cell[1], cell[3]) AS typed,
        CASE
            WHEN typed[:10] SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(typed[:10], '%Y-%m-%d')
            WHEN typed SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(typed, '%d/%m/%Y')
            WHEN typed SIMILAR TO '[A-Za-z]+ \d\d?' THEN try_strptime('2026 ' || typed, ['%Y %B %d', '%Y %b %d'])
            WHEN typed SIMILAR TO '\d\d-\d\d-\d\d' AND tab = 'ops_vehicle_log' THEN try_strptime(typed, '%d-%m-%y')
        END AS moment
    FROM {{trimmed_cells}}
    WHERE tab <> 'ops_zone_master'
)
