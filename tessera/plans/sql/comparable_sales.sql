WITH c AS ({clean_sales}),
p AS (SELECT a.unique_id, b.sale_price AS price
      FROM c a JOIN c b ON a.property_split_city = b.property_split_city AND a.land_use = b.land_use AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms
                       AND b.sale_date_converted < a.sale_date_converted AND b.sale_price > 0
      QUALIFY row_number() OVER (PARTITION BY a.unique_id ORDER BY b.sale_date_converted DESC, b.unique_id DESC) <= 5)
SELECT c.unique_id, CAST(count(price) AS INTEGER) AS comparable_count, median(price) AS comparable_price FROM c LEFT JOIN p USING (unique_id) GROUP BY 1
