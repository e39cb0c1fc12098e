-- Per entity: case years, coverage years and the years only one table has.
WITH ck AS (SELECT DISTINCT entity AS country, year FROM polio_cases),
vk AS (SELECT DISTINCT entity AS country, year FROM vaccination_coverage)
SELECT COALESCE(ck.country, vk.country) AS country,
       COUNT(ck.year) AS case_years, COUNT(vk.year) AS coverage_years,
       COUNT(*) FILTER (WHERE vk.year IS NULL) AS case_years_without_coverage,
       COUNT(*) FILTER (WHERE ck.year IS NULL) AS coverage_years_without_cases
FROM ck FULL OUTER JOIN vk ON ck.country = vk.country AND ck.year = vk.year
GROUP BY COALESCE(ck.country, vk.country)
