WITH c AS ({clean_sales}) SELECT sold_as_vacant, count(sold_as_vacant) AS sold_vacant_status FROM c GROUP BY sold_as_vacant
