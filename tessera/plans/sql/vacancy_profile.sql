WITH s AS ({split_owner_address})
SELECT sold_as_vacant, count(sold_as_vacant) AS value_count FROM s GROUP BY sold_as_vacant ORDER BY value_count
