WITH s AS ({deduplicate_sales})
SELECT * EXCLUDE (property_address, owner_address, tax_district, sale_date) FROM s
