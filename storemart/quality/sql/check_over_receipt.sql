SELECT * FROM {{fct_supplier_orders}} WHERE received_qty > ordered_qty
