SELECT date, sum(new_cases) AS total_new_cases, CAST(sum(CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END) AS BIGINT) AS total_new_deaths,
       CAST(sum(CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END) AS DOUBLE) / NULLIF(sum(new_cases), 0) * 100 AS death_percentage
FROM epi_deaths WHERE continent IS NOT NULL GROUP BY date
