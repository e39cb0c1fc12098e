-- Stack order of the income-group series over the zero-filled grid.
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
rates AS (
    SELECT income_group, year,
           COALESCE(SUM(num_cases), 0.0) / NULLIF(COALESCE(SUM(total_pop), 0.0), 0) * 1000000 AS income_cases_per_million
    FROM enriched WHERE income_group IS NOT NULL
    GROUP BY income_group, year
),
grid AS (
    SELECT y.year, g.income_group, r.income_cases_per_million AS v
    FROM (SELECT DISTINCT year FROM rates) y
    CROSS JOIN (SELECT DISTINCT income_group FROM rates) g
    LEFT JOIN rates r ON r.year = y.year AND r.income_group = g.income_group
),
dense AS (
    SELECT year, income_group, COALESCE(v, 0.0) AS rate, v IS NULL AS filled FROM grid
),
ranks AS (
    SELECT income_group, AVG(rate) AS mean_rate, COUNT(*) AS years, COUNT(*) FILTER (WHERE filled) AS filled_years,
           CAST(ROW_NUMBER() OVER (ORDER BY AVG(rate) DESC, income_group) AS INTEGER) AS series_rank
    FROM dense GROUP BY income_group
)
SELECT income_group, mean_rate, years, filled_years, series_rank FROM ranks
