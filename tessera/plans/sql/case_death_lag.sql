WITH s AS (SELECT * FROM ({daily_case_series}) WHERE iso_code IN (SELECT iso_code FROM epi_deaths WHERE continent IS NOT NULL)),
l AS (SELECT a.iso_code, CAST(b.day - a.day AS INTEGER) AS lag_days, corr(a.daily_cases, b.daily_deaths) AS r, count(*) AS n
      FROM s a JOIN s b ON a.iso_code = b.iso_code AND b.day BETWEEN a.day AND a.day + 56
      WHERE a.daily_cases IS NOT NULL AND b.daily_deaths IS NOT NULL GROUP BY ALL
      HAVING count(*) >= 30 AND min(a.daily_cases) < max(a.daily_cases) AND min(b.daily_deaths) < max(b.daily_deaths)),
b AS (SELECT *, max(r) OVER (PARTITION BY iso_code) AS best FROM l)
SELECT c.iso_code, lag_days, r AS correlation, n AS pair_count FROM (SELECT DISTINCT iso_code FROM s) c
LEFT JOIN (SELECT * FROM b WHERE r >= best - 1e-9 QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY lag_days) = 1) USING (iso_code)
