SELECT continent, CAST(date_trunc('month', date) AS DATE) AS month, sum(new_cases) AS new_cases_sum,
       CAST(sum(CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END) AS BIGINT) AS new_deaths_sum,
       CAST(sum(CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END) AS DOUBLE) / NULLIF(sum(new_cases), 0) * 100 AS case_fatality_percentage
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY continent, month
