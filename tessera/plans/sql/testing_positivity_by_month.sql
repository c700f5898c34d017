SELECT continent, CAST(date_trunc('month', date) AS DATE) AS month, sum(new_tests) AS tests_sum,
       count(positive_rate) AS rate_reports, avg(positive_rate) AS mean_positive_rate,
       sum(CASE WHEN new_tests IS NOT NULL AND positive_rate IS NOT NULL THEN new_tests * positive_rate END)
         / NULLIF(sum(CASE WHEN new_tests IS NOT NULL AND positive_rate IS NOT NULL THEN new_tests END), 0)
         AS weighted_positive_rate
FROM epi_vaccinations WHERE continent IS NOT NULL GROUP BY continent, month
