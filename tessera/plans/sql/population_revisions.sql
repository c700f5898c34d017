SELECT location, count(DISTINCT population) AS population_values, min(population) AS lowest_population,
       max(population) AS highest_population
FROM epi_deaths WHERE population IS NOT NULL GROUP BY location HAVING count(DISTINCT population) > 1
