SELECT iso_code, continent, location, date, population, total_cases, new_cases,
       CASE WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN try_cast(trim(total_deaths) AS INTEGER) END AS total_deaths, CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END AS new_deaths,
       reproduction_rate, icu_patients, hosp_patients
FROM epi_deaths
