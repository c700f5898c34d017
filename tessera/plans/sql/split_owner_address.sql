WITH s AS ({split_property_address}),
p AS (SELECT *, string_split(replace(owner_address, ',', '.'), '.') AS _parts FROM s)
SELECT * EXCLUDE (_parts),
       CASE WHEN len(_parts) <= 4 THEN NULLIF(_parts[-3], '') END AS owner_split_address,
       CASE WHEN len(_parts) <= 4 THEN NULLIF(_parts[-2], '') END AS owner_split_city,
       CASE WHEN len(_parts) <= 4 THEN NULLIF(_parts[-1], '') END AS owner_split_state
FROM p
