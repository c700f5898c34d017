WITH c AS ({clean_sales}) SELECT year_built, count(*) AS sale_count, avg(sale_price) AS average_sale_price, avg(total_value) AS average_total_value
FROM c WHERE year_built IS NOT NULL GROUP BY year_built ORDER BY year_built
