SELECT
    order_id,
    row_number() OVER versions AS version_no,
    order_status,
    loaded_at AS valid_from,
    lead(loaded_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL)
    WINDOW sent AS (PARTITION BY order_id ORDER BY loaded_at)
    QUALIFY row_number() OVER sent = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER sent
)
WINDOW versions AS (PARTITION BY order_id ORDER BY loaded_at)
