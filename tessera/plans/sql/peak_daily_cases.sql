WITH c AS (SELECT * FROM epi_deaths WHERE continent IS NOT NULL),
peaks AS (SELECT location, max(new_cases) AS peak_new_cases FROM c GROUP BY location)
SELECT p.location, p.peak_new_cases,
       (SELECT min(c.date) FROM c WHERE c.location = p.location AND c.new_cases = p.peak_new_cases) AS peak_date
FROM peaks p
