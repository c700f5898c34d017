WITH c AS ({add_land_class}) SELECT land_class, sold_as_vacant, count(*) AS sale_count, avg(sale_price) AS average_sale_price
FROM c GROUP BY land_class, sold_as_vacant
