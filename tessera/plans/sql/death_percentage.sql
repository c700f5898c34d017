SELECT location, date, total_cases, total_deaths,
       CASE WHEN trim(total_deaths) = '' THEN 0.0
            WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(trim(total_deaths) AS DOUBLE)
       END / NULLIF(total_cases, 0) * 100 AS death_percentage
FROM epi_deaths WHERE continent IS NOT NULL ORDER BY location, date
