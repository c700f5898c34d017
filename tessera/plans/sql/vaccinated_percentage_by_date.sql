WITH p AS (SELECT d.continent, d.location, d.date, d.population, d.total_deaths, v.new_vaccinations, v.total_vaccinations
           FROM epi_deaths d JOIN epi_vaccinations v ON d.iso_code = v.iso_code AND d.date = v.date
           WHERE d.continent IS NOT NULL AND v.new_vaccinations IS NOT NULL),
r AS (SELECT *, sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_vaccinations FROM p)
SELECT *, cumulative_vaccinations / NULLIF(population, 0) * 100 AS vaccinated_percentage FROM r
