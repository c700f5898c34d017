WITH per_country AS (
  SELECT continent, location, max(CASE WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN try_cast(trim(total_deaths) AS INTEGER) END) AS highest
  FROM epi_deaths WHERE continent IS NOT NULL GROUP BY continent, location)
SELECT continent, count(*) AS countries, CAST(sum(highest) AS BIGINT) AS total_deaths
FROM per_country GROUP BY continent
