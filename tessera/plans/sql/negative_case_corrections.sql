SELECT iso_code, date, new_cases, CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END AS new_deaths_value
FROM epi_deaths WHERE new_cases < 0 OR CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END < 0
