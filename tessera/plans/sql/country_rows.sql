SELECT * FROM epi_deaths WHERE continent IS NOT NULL ORDER BY iso_code
