SELECT 'epi_deaths' AS source_table, iso_code, date, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM epi_deaths x WHERE x.iso_code = d.iso_code AND x.date = d.date)) AS distinct_rows
FROM epi_deaths d GROUP BY iso_code, date HAVING count(*) > 1
UNION ALL
SELECT 'epi_vaccinations', iso_code, date, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM epi_vaccinations x WHERE x.iso_code = v.iso_code AND x.date = v.date))
FROM epi_vaccinations v GROUP BY iso_code, date HAVING count(*) > 1
