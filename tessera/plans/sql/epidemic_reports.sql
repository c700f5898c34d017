WITH p AS (SELECT d.continent, d.location, d.date, d.population, d.total_deaths, v.new_vaccinations, v.total_vaccinations FROM epi_deaths d JOIN epi_vaccinations v ON d.iso_code = v.iso_code WHERE d.continent IS NOT NULL)
SELECT *, sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_vaccinations FROM p ORDER BY location, date, continent NULLS FIRST, population NULLS FIRST, total_deaths NULLS FIRST, new_vaccinations NULLS FIRST, total_vaccinations NULLS FIRST, cumulative_vaccinations NULLS FIRST LIMIT 100
