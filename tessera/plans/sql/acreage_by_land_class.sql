WITH c AS ({add_land_class}) SELECT land_class, count(*) AS property_count, sum(acreage) AS acreage FROM c GROUP BY land_class
