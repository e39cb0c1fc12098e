-- Case rows with region, income group, population and cases per million.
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
)
SELECT * FROM enriched
