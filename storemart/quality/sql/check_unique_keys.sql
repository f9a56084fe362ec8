SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT table_name, value AS key_value
    FROM {{export_keys}} JOIN {{key_owners}} USING (column_name)
    WHERE table_name = owner
    UNION ALL
    SELECT 'raw_inventory_snapshots', snapshot_date || '|' || product_id || '|' || warehouse_id
    FROM raw_inventory_snapshots
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
