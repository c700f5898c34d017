WITH filled AS ({fill_missing_address})
SELECT *,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substring(property_address, 1, strpos(property_address, ',') - 1)
            ELSE property_address END AS property_split_address,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substring(property_address, strpos(property_address, ',') + 1, length(rtrim(property_address)))
       END AS property_split_city
FROM filled
