WITH s AS ({normalize_vacancy}),
r AS (SELECT unique_id, parcel_id, legal_reference,
             min(unique_id) OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference) AS kept_unique_id,
             row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                                ORDER BY unique_id) AS _rank FROM s)
SELECT unique_id, parcel_id, legal_reference, kept_unique_id FROM r WHERE _rank > 1
