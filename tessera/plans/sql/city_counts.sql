WITH c AS ({clean_sales}) SELECT property_split_city AS city, count(property_split_city) AS property_count FROM c GROUP BY property_split_city
