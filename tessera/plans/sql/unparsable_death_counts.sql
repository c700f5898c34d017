SELECT iso_code, date, 'total_deaths' AS column_name, total_deaths AS raw_text FROM epi_deaths
WHERE total_deaths IS NOT NULL AND trim(total_deaths) <> '' AND CASE WHEN trim(total_deaths) = '' THEN 0 WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN try_cast(trim(total_deaths) AS INTEGER) END IS NULL
UNION ALL
SELECT iso_code, date, 'new_deaths', new_deaths FROM epi_deaths
WHERE new_deaths IS NOT NULL AND trim(new_deaths) <> '' AND CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END IS NULL
