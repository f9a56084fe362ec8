SELECT
    row_no,
    cell[1] AS zone_id,
    titled[2] AS zone_name,
    CASE
        WHEN titled[3] IN ('Nairobi', 'Nbo') THEN 'Nairobi'
        WHEN titled[3] IN ('Kiambu', 'Kbu', 'Kia') THEN 'Kiambu'
        ELSE titled[3]
    END AS county,
    cell[4] AS dispatch_hub,
    upper(nullif(cell[5], '')) IN ('Y', 'YES', 'TRUE', '1') AS is_active
FROM (
    SELECT
        *,
        list_transform(cell, lambda text: array_to_string(list_transform(
            string_split(lower(text), ''),
            lambda letter, i: if(
                i = 1 OR text[i - 1] SIMILAR TO '[\s\pZ\x0B\x85[:punct:]]' AND text[i - 1] <> '''',
                upper(letter),
                letter
            )
        ), '')) AS titled
    FROM {{trimmed_cells}}
    WHERE tab = 'ops_zone_master' AND cell[1] <> '' AND cell[1] NOT ILIKE 'zone_id%'
)
