WITH r AS (SELECT iso_code, CAST(date AS DATE) AS d, max(new_cases) AS c,
                  max(CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(new_deaths) AS INTEGER) END) AS x
           FROM epi_deaths GROUP BY ALL),
days AS (SELECT iso_code, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY iso_code),
n AS (SELECT *, coalesce(d - lag(d) OVER (PARTITION BY iso_code ORDER BY d), 1) AS k FROM r)
SELECT days.iso_code, day, CAST(k AS INTEGER) AS days_covered, c / k AS daily_cases, x / k AS daily_deaths
FROM days ASOF JOIN n ON days.iso_code = n.iso_code AND days.day <= n.d
