WITH c AS ({clean_sales}) SELECT CASE WHEN coalesce((land_use ILIKE 'Residential%' OR land_use ILIKE 'Apartment%' OR land_use ILIKE '%Family' OR land_use ILIKE '%plex' OR land_use ILIKE '%Condo%' OR land_use ILIKE '%home%' OR land_use ILIKE '%line%' OR land_use ILIKE '%res%'), false) THEN 'Residential Allocations' ELSE 'Non-Residential Allocations' END AS land_class, count(*) AS land_class_count FROM c GROUP BY land_class ORDER BY land_class_count DESC
