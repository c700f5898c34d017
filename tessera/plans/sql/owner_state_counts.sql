WITH c AS ({clean_sales}) SELECT owner_split_state, count(*) AS sale_count FROM c GROUP BY owner_split_state
