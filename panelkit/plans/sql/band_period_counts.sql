-- Entities per coverage band and period.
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
),
summary_rows AS (
    SELECT *, CAST(1980 + 3 * floor((year - 1980) / 3) AS INTEGER) AS year_group
    FROM imputed
    WHERE pol3_immunization_rate IS NOT NULL AND cases_per_million IS NOT NULL
      AND code IS NOT NULL AND length(code) = 3 AND income_group IS NOT NULL
),
summary_means AS (
    -- Mean coverage as one exact ratio: observed values plus k filled values
    -- of fill_sum / fill_count each, over n rows.
    SELECT country, code, year_group, income_group,
           CASE WHEN COUNT(*) FILTER (WHERE observed IS NULL) = 0
                THEN SUM(CAST(observed AS DECIMAL(38, 12))) / COUNT(*)
                ELSE (COALESCE(SUM(CAST(observed AS DECIMAL(38, 12))), 0) * ANY_VALUE(fill_count)
                      + COUNT(*) FILTER (WHERE observed IS NULL) * ANY_VALUE(fill_sum))
                     / (COUNT(*) * ANY_VALUE(fill_count)) END AS p,
           AVG(cases_per_million) AS c, AVG(total_pop) AS t
    FROM summary_rows
    GROUP BY country, code, year_group, income_group
),
summary AS (
    SELECT country, code, year_group,
           CAST(year_group AS VARCHAR) || '-' || CAST(year_group + 2 AS VARCHAR) AS period_label,
           income_group, p AS pol3_immunization_rate, c AS cases_per_million, t AS total_pop,
           CASE WHEN p >= 95 THEN 'Muy Alta (≥95%)'
                WHEN p >= 85 THEN 'Alta (85-94%)'
                WHEN p >= 70 THEN 'Media (70-84%)'
                WHEN p >= 50 THEN 'Baja (50-69%)'
                ELSE 'Muy Baja (<50%)' END AS vaccination_category,
           CASE WHEN c > 0 THEN LEAST(sqrt(c) * 8 + 5, 40.0) ELSE 3.0 END AS bubble_size
    FROM summary_means
)
SELECT year_group, period_label, vaccination_category, COUNT(*) AS entities,
       AVG(cases_per_million) AS mean_cases_per_million, SUM(total_pop) AS total_pop_sum
FROM summary GROUP BY year_group, period_label, vaccination_category
