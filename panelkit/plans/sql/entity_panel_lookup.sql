-- Gap-filled panel rows of the entity with the most case rows.
WITH cases AS (
    SELECT entity AS country, code, year,
           CASE WHEN isnan(paralytic_cases) THEN NULL ELSE paralytic_cases END AS num_cases
    FROM polio_cases
),
pop AS (
    SELECT country_code AS code, CAST(substr(y, 2) AS INTEGER) AS year,
           CASE WHEN isnan(v) THEN NULL ELSE v END AS total_pop
    FROM (SELECT country_code, COLUMNS('^y[0-9]{4}$') FROM total_population)
         UNPIVOT INCLUDE NULLS (v FOR y IN (COLUMNS('^y[0-9]{4}$')))
),
enriched AS (
    SELECT c.country, c.code, c.year, c.num_cases, m.region, m.income_group, p.total_pop,
           c.num_cases / NULLIF(p.total_pop, 0) * 1000000 AS cases_per_million
    FROM cases c
    LEFT JOIN country_metadata m ON m.country_code = c.code
    LEFT JOIN pop p ON p.code = c.code AND p.year = c.year
),
paired AS (
    SELECT e.*, CASE WHEN isnan(v.pol3_pct) THEN NULL ELSE v.pol3_pct END AS pol3
    FROM enriched e
    LEFT JOIN vaccination_coverage v ON v.entity = e.country AND v.year = e.year
),
filled AS (
    SELECT *,
           SUM(CAST(pol3 AS DECIMAL(38, 12))) OVER (PARTITION BY country) AS fill_sum,
           COUNT(pol3) OVER (PARTITION BY country) AS fill_count
    FROM paired
),
imputed AS (
    SELECT country, code, year, num_cases, region, income_group, total_pop, cases_per_million,
           COALESCE(pol3, fill_sum / NULLIF(fill_count, 0)) AS pol3_immunization_rate,
           pol3 AS observed, fill_sum, fill_count
    FROM filled
)
SELECT country, code, year, num_cases, region, income_group, total_pop, cases_per_million,
       pol3_immunization_rate
FROM imputed
WHERE country = (SELECT country FROM cases GROUP BY country ORDER BY COUNT(*) DESC, country LIMIT 1)
