WITH c AS ({clean_daily_reports}), r AS (SELECT *, (SELECT arg_max(p.people_vaccinated, p.report_date) FROM c p
                      WHERE p.iso_code = c.iso_code AND p.report_date <= c.report_date AND p.people_vaccinated IS NOT NULL) AS pv FROM c)
SELECT CAST(date_trunc('quarter', report_date) AS DATE) AS quarter_start,
       CAST(greatest(0, least(90, floor(coalesce(pv, 0) / population * 100 / 10) * 10)) AS INTEGER) AS coverage_from,
       count(DISTINCT iso_code) AS country_count, sum(new_cases) AS new_cases_sum, CAST(sum(new_deaths) AS BIGINT) AS new_deaths_sum,
       sum(new_deaths) / nullif(sum(new_cases), 0) * 100 AS case_fatality_percentage
FROM r WHERE continent IS NOT NULL AND population > 0 GROUP BY 1, 2
