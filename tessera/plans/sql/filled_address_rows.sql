WITH dated AS ({standardize_sale_date}),
a AS (SELECT *, row_number() OVER () AS _rn FROM dated WHERE property_address IS NULL AND parcel_id IS NOT NULL)
SELECT a.unique_id, a.parcel_id, min(b.property_address) AS filled_address, count(*) AS donor_rows
FROM a JOIN dated b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE b.property_address IS NOT NULL
GROUP BY a._rn, a.unique_id, a.parcel_id
