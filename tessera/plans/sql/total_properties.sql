WITH c AS ({clean_sales}) SELECT count(land_use) AS total_property_count FROM c
