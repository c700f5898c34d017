WITH c AS ({add_land_class}) SELECT land_class, CASE WHEN sale_price BETWEEN 0 AND 99999 THEN '0 - 99999' WHEN sale_price BETWEEN 100000 AND 499999 THEN '100000 - 499999' WHEN sale_price BETWEEN 500000 AND 999999 THEN '500000 - 999999' ELSE 'Above 1M' END AS sales_group, count(*) AS sales_count, sum(acreage) AS total_acreage
FROM c GROUP BY land_class, sales_group
