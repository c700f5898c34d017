WITH c AS ({clean_sales}) SELECT property_split_city AS city, CAST(year(sale_date_converted) AS INTEGER) AS year_sold, count(*) AS sale_count,
       count(sale_price) AS priced_count, sum(sale_price) AS total_price,
       sum(sale_price) / NULLIF(count(sale_price), 0) AS average_price
FROM c GROUP BY city, year_sold
