WITH c AS ({clean_sales})
SELECT property_split_city AS city, CAST(year(sale_date_converted) AS INTEGER) AS year_sold, count(*) AS sale_count,
       count(CASE WHEN owner_split_address IS NOT NULL THEN 1 END) AS owner_street_known,
       count(CASE WHEN owner_split_address IS NOT NULL
                   AND upper(trim(owner_split_address)) = upper(trim(property_split_address)) THEN 1 END) AS owner_occupied,
       CAST(count(CASE WHEN owner_split_address IS NOT NULL
                        AND upper(trim(owner_split_address)) = upper(trim(property_split_address)) THEN 1 END) AS DOUBLE)
         / NULLIF(count(CASE WHEN owner_split_address IS NOT NULL THEN 1 END), 0) * 100 AS owner_occupied_percentage
FROM c GROUP BY city, year_sold
