SELECT a.parcel_id, a.property_address, b.parcel_id AS donor_parcel_id, b.property_address AS donor_address,
       coalesce(a.property_address, b.property_address) AS filled_address
FROM parcel_sales a JOIN parcel_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
