SELECT row_no, if(starts_with(typed, '+2540') OR NOT valid, NULL, '+254' || right(digits, 9)) AS phone_e164
FROM (
    SELECT
        row_no,
        cell[3] AS typed,
        regexp_replace(typed, '\D', '', 'g') AS digits,
        digits SIMILAR TO '254\d{9}|0\d{9}|[17]\d{8}' AS valid
    FROM {{trimmed_cells}}
    WHERE tab = 'ops_driver_roster'
)
