SELECT
    row_no,
    CASE WHEN kept SIMILAR TO '\d*\.?\d*' AND kept NOT IN ('', '.') THEN
        try_cast(round(try_cast(shortened AS DECIMAL(30, 7)) * factor, 2) AS DECIMAL(18, 2))
    END AS cost_kes
FROM (
    SELECT
        row_no,
        regexp_replace(cell[4], '[^\d.]', '', 'g') AS kept,
        '0' || regexp_extract(kept, '^\d*(\.\d{1,7})?') AS shortened,
        if(right(cell[4], 1) IN ('K', 'k'), 1000, 1) AS factor
    FROM {{trimmed_cells}}
    WHERE tab = 'ops_vehicle_log'
)
