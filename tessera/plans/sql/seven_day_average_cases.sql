WITH c AS (SELECT * FROM epi_deaths WHERE continent IS NOT NULL),
days AS (SELECT DISTINCT location, date FROM c)
SELECT d.location, d.date,
       (SELECT sum(c.new_cases) FROM c WHERE c.location = d.location AND c.date BETWEEN d.date - INTERVAL 6 DAY AND d.date) / 7 AS cases_7day_average,
       (SELECT sum(CASE WHEN trim(c.new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(c.new_deaths), '[+-]?[0-9]+') THEN try_cast(trim(c.new_deaths) AS INTEGER) END) FROM c WHERE c.location = d.location AND c.date BETWEEN d.date - INTERVAL 6 DAY AND d.date) / 7 AS deaths_7day_average
FROM days d
