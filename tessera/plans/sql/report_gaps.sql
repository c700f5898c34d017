SELECT iso_code, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS report_days,
       CAST(datediff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM epi_deaths GROUP BY iso_code
