SELECT location, population, max(CASE WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN try_cast(trim(total_deaths) AS INTEGER) END) AS highest_deaths,
       max(CASE WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN try_cast(trim(total_deaths) AS INTEGER) END / NULLIF(population, 0)) * 100 AS deaths_per_population_percentage
FROM epi_deaths WHERE continent IS NOT NULL
GROUP BY location, population ORDER BY deaths_per_population_percentage DESC NULLS LAST
