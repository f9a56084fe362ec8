WITH cells AS (SELECT * FROM {{export_keys}} JOIN {{key_owners}} USING (column_name) WHERE value IS NOT NULL)
SELECT table_name, column_name, value AS missing_value, count(*) AS row_count
FROM cells AS child
WHERE NOT EXISTS (
    SELECT 1 FROM cells AS parent
    WHERE parent.table_name = child.owner AND parent.column_name = child.column_name AND parent.value = child.value
)
GROUP BY ALL
