WITH w AS (
  SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(new_cases) AS week_cases
  FROM epi_deaths WHERE continent IS NOT NULL GROUP BY location, week_start)
SELECT w.location, w.week_start, w.week_cases, p.week_cases AS previous_week_cases,
       w.week_cases / NULLIF(p.week_cases, 0) AS growth_ratio
FROM w LEFT JOIN w p ON p.location = w.location AND p.week_start = w.week_start - INTERVAL 7 DAY
