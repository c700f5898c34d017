WITH dated AS ({standardize_sale_date})
SELECT a.* REPLACE (
         CASE WHEN a.property_address IS NULL AND a.parcel_id IS NOT NULL
              THEN (SELECT min(b.property_address) FROM dated b
                    WHERE b.parcel_id = a.parcel_id AND b.unique_id <> a.unique_id)
              ELSE a.property_address END AS property_address)
FROM dated a
