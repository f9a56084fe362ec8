SELECT * FROM raw_suppliers
