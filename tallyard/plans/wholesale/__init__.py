"""Reports on the wholesale star schema: lineitem, orders, customer, part, supplier, nation and region."""
