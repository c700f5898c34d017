WITH c AS ({clean_sales}), u AS (SELECT *, total_value / sale_price AS r FROM c WHERE sale_price > 0 AND total_value > 0
                                 AND legal_reference IN (SELECT legal_reference FROM c GROUP BY 1 HAVING count(*) = 1)),
m AS (SELECT *, median(r) OVER (PARTITION BY property_split_city) AS med FROM u)
SELECT property_split_city AS city, count(*) AS sale_count, any_value(med) AS median_ratio, sum(total_value) / sum(sale_price) AS weighted_mean_ratio,
       100 * avg(abs(r - med)) / any_value(med) AS coefficient_of_dispersion, avg(r) / (sum(total_value) / sum(sale_price)) AS price_related_differential
FROM m GROUP BY property_split_city
