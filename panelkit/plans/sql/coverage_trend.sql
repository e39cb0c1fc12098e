-- Per entity: least-squares trend of observed Pol3 coverage over the years.
WITH obs AS (
    SELECT entity AS country, CAST(year AS DOUBLE) AS year, pol3_pct AS pol3
    FROM vaccination_coverage WHERE pol3_pct IS NOT NULL AND NOT isnan(pol3_pct)
)
SELECT country, COUNT(*) AS n, CAST(MIN(year) AS INTEGER) AS first_year,
       CAST(MAX(year) AS INTEGER) AS last_year,
       REGR_SLOPE(pol3, year) AS slope, REGR_INTERCEPT(pol3, year) AS intercept,
       CASE WHEN MIN(pol3) = MAX(pol3) THEN NULL ELSE REGR_R2(pol3, year) END AS r2
FROM obs GROUP BY country
HAVING COUNT(*) >= 2 AND MIN(year) < MAX(year)
