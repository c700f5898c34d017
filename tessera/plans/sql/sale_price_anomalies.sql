SELECT unique_id, parcel_id, legal_reference, sale_price,
       CASE WHEN sale_price IS NULL THEN 'missing' WHEN sale_price <= 0 THEN 'not positive'
            WHEN sale_price <> floor(sale_price) THEN 'fractional' WHEN sale_price > 20000000 THEN 'above 20M' END AS reason
FROM parcel_sales
WHERE sale_price IS NULL OR sale_price <= 0 OR sale_price <> floor(sale_price) OR sale_price > 20000000
