WITH v AS (SELECT * FROM epi_vaccinations WHERE continent IS NOT NULL),
members AS (SELECT DISTINCT continent, location FROM v),
pvdate AS (SELECT location, max(date) AS d FROM v WHERE people_vaccinated IS NOT NULL GROUP BY location),
pv AS (SELECT v.location, max(v.people_vaccinated) AS pv FROM v JOIN pvdate ON v.location = pvdate.location AND v.date = pvdate.d
       WHERE v.people_vaccinated IS NOT NULL GROUP BY v.location),
pop AS (SELECT location, max(population) AS pop FROM epi_deaths GROUP BY location),
per AS (SELECT m.continent, m.location, pv.pv, pop.pop FROM members m LEFT JOIN pv ON m.location = pv.location
        LEFT JOIN pop ON m.location = pop.location)
SELECT continent, count(*) AS countries,
       sum(CASE WHEN pv IS NOT NULL AND pop IS NOT NULL THEN pop END) AS population_total,
       sum(CASE WHEN pv IS NOT NULL AND pop IS NOT NULL THEN pv END) AS people_vaccinated_total,
       sum(CASE WHEN pv IS NOT NULL AND pop IS NOT NULL THEN pv END)
         / NULLIF(sum(CASE WHEN pv IS NOT NULL AND pop IS NOT NULL THEN pop END), 0) * 100 AS coverage_percentage
FROM per GROUP BY continent
