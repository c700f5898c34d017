WITH c AS ({clean_sales}) , p AS (SELECT parcel_id, count(*) AS sale_count, min(sale_date_converted) AS first_sale_date,
                max(sale_date_converted) AS last_sale_date FROM c WHERE parcel_id IS NOT NULL GROUP BY parcel_id)
SELECT CAST(row_number() OVER (ORDER BY sale_count DESC, parcel_id) AS INTEGER) AS sales_rank, parcel_id, sale_count,
       first_sale_date, last_sale_date
FROM p ORDER BY sale_count DESC, parcel_id LIMIT 10
