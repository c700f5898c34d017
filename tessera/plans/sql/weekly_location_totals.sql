SELECT iso_code, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS report_rows,
       sum(new_cases) AS new_cases_sum, CAST(sum(CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END) AS BIGINT) AS new_deaths_sum
FROM epi_deaths GROUP BY iso_code, week_start
