WITH d AS (SELECT * REPLACE (CASE WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN try_cast(trim(total_deaths) AS INTEGER) END AS total_deaths,
                             CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END AS new_deaths) FROM epi_deaths),
a AS (SELECT iso_code, CAST(date AS DATE) AS report_date, max(population) AS population, max(total_cases) AS total_cases, max(new_cases) AS new_cases,
             max(total_deaths) AS total_deaths, max(new_deaths) AS new_deaths, max(reproduction_rate) AS reproduction_rate, max(icu_patients) AS icu_patients,
             max(hosp_patients) AS hosp_patients, max(continent) AS c1, max(location) AS l1 FROM d GROUP BY ALL),
b AS (SELECT iso_code, CAST(date AS DATE) AS report_date, max(new_tests) AS new_tests, max(total_tests) AS total_tests, max(positive_rate) AS positive_rate,
             max(tests_units) AS tests_units, max(total_vaccinations) AS total_vaccinations, max(people_vaccinated) AS people_vaccinated,
             max(people_fully_vaccinated) AS people_fully_vaccinated, max(new_vaccinations) AS new_vaccinations, max(stringency_index) AS stringency_index,
             max(continent) AS c2, max(location) AS l2 FROM epi_vaccinations GROUP BY ALL)
SELECT iso_code, report_date, greatest(c1, c2) AS continent, greatest(l1, l2) AS location, population, total_cases, new_cases, total_deaths, new_deaths,
       reproduction_rate, icu_patients, hosp_patients, new_tests, total_tests, positive_rate, tests_units, total_vaccinations, people_vaccinated,
       people_fully_vaccinated, new_vaccinations, stringency_index
FROM a FULL JOIN b USING (iso_code, report_date)
