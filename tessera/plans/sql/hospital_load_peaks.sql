WITH c AS (SELECT * FROM epi_deaths WHERE continent IS NOT NULL),
p AS (SELECT location, max(icu_patients) AS peak_icu_patients, max(hosp_patients) AS peak_hosp_patients,
             max(icu_patients / NULLIF(population, 0)) * 1000000 AS icu_per_million,
             max(hosp_patients / NULLIF(population, 0)) * 1000000 AS hosp_per_million
      FROM c GROUP BY location)
SELECT p.location, p.peak_icu_patients,
       (SELECT min(c.date) FROM c WHERE c.location = p.location AND c.icu_patients = p.peak_icu_patients) AS peak_icu_date,
       p.peak_hosp_patients, p.icu_per_million, p.hosp_per_million
FROM p
