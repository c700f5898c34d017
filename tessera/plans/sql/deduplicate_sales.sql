WITH s AS ({normalize_vacancy}),
r AS (SELECT *, row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                                   ORDER BY unique_id) AS _rank FROM s)
SELECT * EXCLUDE (_rank) FROM r WHERE _rank = 1
