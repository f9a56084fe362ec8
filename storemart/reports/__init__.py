"""Business reporting: dashboard KPIs, ad-hoc SQL, and sales, customer, logistics and inventory reports."""
