SELECT
    * EXCLUDE (supplier_id),
    supplier_id,
    (SELECT supplier_name FROM raw_suppliers AS s WHERE s.supplier_id = p.supplier_id) AS supplier_name
FROM raw_products AS p
