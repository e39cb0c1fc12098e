-- The wide population table as one row per code and year.
WITH pop AS (
    SELECT country_code AS code, CAST(substr(y, 2) AS INTEGER) AS year,
           CASE WHEN isnan(v) THEN NULL ELSE v END AS total_pop
    FROM (SELECT country_code, COLUMNS('^y[0-9]{4}$') FROM total_population)
         UNPIVOT INCLUDE NULLS (v FOR y IN (COLUMNS('^y[0-9]{4}$')))
)
SELECT code, year, total_pop FROM pop
