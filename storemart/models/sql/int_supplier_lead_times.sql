SELECT * FROM {{fct_supplier_orders}}
