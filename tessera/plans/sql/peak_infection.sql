SELECT location, population, max(total_cases) AS highest_cases,
       max(total_cases / NULLIF(population, 0)) * 100 AS infected_percentage
FROM epi_deaths WHERE continent IS NOT NULL
GROUP BY location, population ORDER BY infected_percentage DESC NULLS LAST
