WITH s AS (SELECT * FROM ({daily_case_series}) WHERE iso_code IN (SELECT iso_code FROM epi_deaths WHERE continent IS NOT NULL)),
m AS (SELECT a.iso_code, a.day, any_value(a.daily_cases) AS c, avg(b.daily_cases) AS smooth
      FROM s a JOIN s b ON a.iso_code = b.iso_code AND b.day BETWEEN a.day - 6 AND a.day GROUP BY ALL),
h AS (SELECT m.* FROM m JOIN (SELECT iso_code, avg(daily_cases) AS level FROM s GROUP BY 1) USING (iso_code) WHERE level > 0 AND smooth > 1.000001 * level),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY iso_code ORDER BY day) AS INTEGER) AS island FROM h),
w AS (SELECT *, max(smooth) OVER (PARTITION BY iso_code, island) AS peak FROM i)
SELECT iso_code, CAST(row_number() OVER (PARTITION BY iso_code ORDER BY min(day)) AS INTEGER) AS wave_number, min(day) AS start_day,
       min(day) FILTER (smooth >= 0.999999 * peak) AS peak_day, max(day) AS end_day, max(smooth) AS peak_cases, sum(c) AS wave_cases
FROM w GROUP BY iso_code, island
