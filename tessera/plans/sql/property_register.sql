WITH c AS ({clean_sales}), s AS (SELECT *, (sale_date_converted, unique_id) AS k FROM c WHERE parcel_id IS NOT NULL)
SELECT parcel_id, property_split_address, arg_max(property_split_city, k) FILTER (property_split_city IS NOT NULL) AS property_split_city,
       arg_max(land_use, k) FILTER (land_use IS NOT NULL) AS land_use, arg_max(owner_name, k) FILTER (owner_name IS NOT NULL) AS owner_name,
       arg_max(acreage, k) FILTER (acreage IS NOT NULL) AS acreage, arg_max(total_value, k) FILTER (total_value IS NOT NULL) AS total_value,
       arg_max(year_built, k) FILTER (year_built IS NOT NULL) AS year_built, arg_max(bedrooms, k) FILTER (bedrooms IS NOT NULL) AS bedrooms,
       count(*) AS sale_count, min(sale_date_converted) AS first_sale_date, max(sale_date_converted) AS last_sale_date,
       arg_max(sale_price, k) FILTER (sale_price > 0) AS last_price, arg_max(sale_date_converted, k) FILTER (sale_price > 0) AS last_price_date
FROM s GROUP BY parcel_id, property_split_address
