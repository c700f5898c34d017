SELECT * REPLACE (CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date),
       CAST(sale_date AS DATE) AS sale_date_converted
FROM parcel_sales
