WITH c AS ({clean_sales}), d AS (SELECT *, count(*) OVER w AS n, sum(total_value) OVER w AS v, bool_and(coalesce(total_value > 0, false)) OVER w AS valued
                                 FROM c WINDOW w AS (PARTITION BY legal_reference, sale_date_converted, sale_price))
SELECT unique_id, n AS property_count, CASE WHEN valued THEN total_value / v ELSE 1 / n END AS price_share,
       sale_price * CASE WHEN valued THEN total_value / v ELSE 1 / n END AS allocated_price
FROM d
