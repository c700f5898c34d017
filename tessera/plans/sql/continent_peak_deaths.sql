SELECT continent, max(CASE WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN try_cast(trim(total_deaths) AS INTEGER) END) AS highest_deaths
FROM epi_deaths WHERE continent IS NOT NULL
GROUP BY continent ORDER BY highest_deaths DESC NULLS LAST
