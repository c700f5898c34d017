WITH c AS (SELECT * FROM epi_deaths WHERE continent IS NOT NULL),
latest AS (SELECT location, max(date) AS latest_date FROM c GROUP BY location),
status AS (
  SELECT l.location, l.latest_date, max(c.total_cases) AS total_cases,
         max(CASE WHEN trim(c.total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(c.total_deaths), '[+-]?[0-9]+') THEN try_cast(trim(c.total_deaths) AS INTEGER) END) AS total_deaths, max(c.population) AS population
  FROM latest l JOIN c ON c.location = l.location AND c.date = l.latest_date
  GROUP BY l.location, l.latest_date),
vdate AS (SELECT location, max(date) AS d FROM epi_vaccinations WHERE total_vaccinations IS NOT NULL GROUP BY location),
vacc AS (SELECT v.location, max(v.total_vaccinations) AS tv FROM epi_vaccinations v JOIN vdate ON v.location = vdate.location AND v.date = vdate.d
         WHERE v.total_vaccinations IS NOT NULL GROUP BY v.location)
SELECT s.location, s.latest_date, s.total_cases, s.total_deaths, s.population,
       s.total_deaths / NULLIF(s.total_cases, 0) * 100 AS death_percentage,
       s.total_cases / NULLIF(s.population, 0) * 100 AS infected_percentage,
       vacc.tv AS latest_total_vaccinations
FROM status s LEFT JOIN vacc ON s.location = vacc.location
