SELECT location, date, population, total_cases, total_cases / NULLIF(population, 0) * 100 AS infected_percentage
FROM epi_deaths WHERE continent IS NOT NULL ORDER BY location, date
