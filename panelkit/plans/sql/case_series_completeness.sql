-- Per entity of the case table: span, years, repeats and missing values.
WITH per_entity AS (
    SELECT entity AS country, MIN(year) AS first_year, MAX(year) AS last_year,
           COUNT(DISTINCT year) AS years_present, COUNT(*) AS rows,
           COUNT(*) FILTER (WHERE paralytic_cases IS NULL OR isnan(paralytic_cases)) AS missing_values,
           COUNT(DISTINCT code) AS codes
    FROM polio_cases GROUP BY entity
)
SELECT country, first_year, last_year, years_present,
       last_year - first_year + 1 - years_present AS missing_years, rows, missing_values, codes
FROM per_entity
