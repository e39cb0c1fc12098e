-- Per income group and year: observed Pol3 coverage rows, their mean, lowest and highest value.
WITH cov AS (
    SELECT code, year, CASE WHEN isnan(pol3_pct) THEN NULL ELSE pol3_pct END AS pol3
    FROM vaccination_coverage
)
SELECT m.income_group, c.year, COUNT(*) AS entity_years, AVG(c.pol3) AS mean_coverage,
       MIN(c.pol3) AS min_coverage, MAX(c.pol3) AS max_coverage
FROM cov c
JOIN country_metadata m ON m.country_code = c.code
WHERE c.pol3 IS NOT NULL AND m.income_group IS NOT NULL
GROUP BY m.income_group, c.year
