WITH c AS ({clean_sales}) SELECT DISTINCT year_built, total_value, CAST(year(sale_date_converted) AS INTEGER) AS year_sold, sale_price
FROM c WHERE year_built IS NOT NULL ORDER BY year_built
