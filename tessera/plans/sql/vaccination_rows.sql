SELECT * FROM epi_vaccinations ORDER BY location, date
