WITH c AS ({clean_sales}) , o AS (SELECT parcel_id, unique_id, sale_date_converted AS d, sale_price AS p,
                lag(unique_id) OVER w AS pid, lag(sale_date_converted) OVER w AS pd, lag(sale_price) OVER w AS pp
         FROM c WHERE parcel_id IS NOT NULL WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date_converted, unique_id))
SELECT parcel_id, pid AS earlier_unique_id, unique_id AS later_unique_id, pd AS earlier_date, d AS later_date,
       pp AS earlier_price, p AS later_price, p - pp AS price_change, CAST(datediff('day', pd, d) AS INTEGER) AS days_between
FROM o WHERE pid IS NOT NULL
