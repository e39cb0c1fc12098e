-- Dense, ranked and stacked pooled rates per region and year.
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
    SELECT region, year,
           COALESCE(SUM(num_cases), 0.0) / NULLIF(COALESCE(SUM(total_pop), 0.0), 0) * 1000000 AS region_cases_per_million
    FROM enriched WHERE region IS NOT NULL
    GROUP BY region, year
),
grid AS (
    SELECT y.year, g.region, r.region_cases_per_million AS v
    FROM (SELECT DISTINCT year FROM rates) y
    CROSS JOIN (SELECT DISTINCT region FROM rates) g
    LEFT JOIN rates r ON r.year = y.year AND r.region = g.region
),
dense AS (
    SELECT year, region, COALESCE(v, 0.0) AS rate, v IS NULL AS filled FROM grid
),
ranks AS (
    SELECT region, AVG(rate) AS mean_rate, COUNT(*) AS years, COUNT(*) FILTER (WHERE filled) AS filled_years,
           CAST(ROW_NUMBER() OVER (ORDER BY AVG(rate) DESC, region) AS INTEGER) AS series_rank
    FROM dense GROUP BY region
)
SELECT year, region, rate, filled, series_rank, lower, lower + rate AS upper
FROM (
    SELECT d.year, d.region, d.rate, d.filled, r.series_rank,
           COALESCE(SUM(d.rate) OVER (PARTITION BY d.year ORDER BY r.series_rank
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS lower
    FROM dense d JOIN ranks r ON r.region = d.region
)
