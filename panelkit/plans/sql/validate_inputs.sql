-- Rule-violation counts per input table and rule.
WITH cases AS (
    SELECT * FROM polio_cases
),
case_rules AS (
    SELECT
      COUNT(*) FILTER (WHERE code IS NULL) AS null_code,
      COUNT(*) FILTER (WHERE code IS NOT NULL AND length(code) <> 3) AS code_not_3_chars,
      COUNT(*) FILTER (WHERE paralytic_cases IS NULL OR isnan(paralytic_cases)) AS missing_cases,
      COUNT(*) FILTER (WHERE paralytic_cases < 0) AS negative_cases,
      COUNT(*) FILTER (WHERE code IS NOT NULL
                         AND code NOT IN (SELECT country_code FROM country_metadata)) AS code_without_metadata,
      COUNT(*) FILTER (WHERE code IS NOT NULL
                         AND code NOT IN (SELECT country_code FROM total_population)) AS code_without_population
    FROM cases
),
case_repeats AS (
    SELECT COALESCE(SUM(n - 1), 0) AS repeated_row
    FROM (SELECT COUNT(*) AS n FROM cases
          GROUP BY entity, code, year, CAST(paralytic_cases AS VARCHAR))
),
case_conflicts AS (
    SELECT COUNT(*) AS conflicting_key FROM (
        SELECT entity, year FROM cases GROUP BY entity, year
        HAVING COUNT(DISTINCT CASE WHEN isnan(paralytic_cases) THEN NULL ELSE paralytic_cases END)
               + MAX(CASE WHEN paralytic_cases IS NULL OR isnan(paralytic_cases) THEN 1 ELSE 0 END) > 1)
),
cov_rules AS (
    SELECT COUNT(*) FILTER (WHERE pol3_pct IS NULL OR isnan(pol3_pct)) AS missing_pol3,
           COUNT(*) FILTER (WHERE pol3_pct > 100 AND NOT isnan(pol3_pct)) AS pol3_above_100
    FROM vaccination_coverage
),
cov_repeats AS (
    SELECT COALESCE(SUM(n - 1), 0) AS repeated_row
    FROM (SELECT COUNT(*) AS n FROM vaccination_coverage
          GROUP BY entity, code, year, CAST(pol3_pct AS VARCHAR), CAST(dtp3_pct AS VARCHAR),
                   CAST(mcv1_pct AS VARCHAR), CAST(bcg_pct AS VARCHAR), CAST(hepb3_pct AS VARCHAR))
),
cov_norm AS (
    SELECT entity, year,
           COALESCE(CAST(CASE WHEN isnan(pol3_pct) THEN NULL ELSE pol3_pct END AS VARCHAR), '~') || '|' ||
           COALESCE(CAST(CASE WHEN isnan(dtp3_pct) THEN NULL ELSE dtp3_pct END AS VARCHAR), '~') || '|' ||
           COALESCE(CAST(CASE WHEN isnan(mcv1_pct) THEN NULL ELSE mcv1_pct END AS VARCHAR), '~') || '|' ||
           COALESCE(CAST(CASE WHEN isnan(bcg_pct) THEN NULL ELSE bcg_pct END AS VARCHAR), '~') || '|' ||
           COALESCE(CAST(CASE WHEN isnan(hepb3_pct) THEN NULL ELSE hepb3_pct END AS VARCHAR), '~') AS t
    FROM vaccination_coverage
),
cov_conflicts AS (
    SELECT COUNT(*) AS conflicting_key FROM (
        SELECT entity, year FROM cov_norm GROUP BY entity, year HAVING COUNT(DISTINCT t) > 1)
),
pop_cells AS (
    SELECT COUNT(*) FILTER (WHERE v IS NULL OR isnan(v) OR v = 0) AS missing_or_zero_cells
    FROM (SELECT country_code, COLUMNS('^y[0-9]{4}$') FROM total_population)
         UNPIVOT INCLUDE NULLS (v FOR y IN (COLUMNS('^y[0-9]{4}$')))
)
SELECT 'polio_cases' AS table_name, 'null_code' AS rule, null_code AS violations FROM case_rules
UNION ALL SELECT 'polio_cases', 'code_not_3_chars', code_not_3_chars FROM case_rules
UNION ALL SELECT 'polio_cases', 'missing_cases', missing_cases FROM case_rules
UNION ALL SELECT 'polio_cases', 'negative_cases', negative_cases FROM case_rules
UNION ALL SELECT 'polio_cases', 'repeated_row', repeated_row FROM case_repeats
UNION ALL SELECT 'polio_cases', 'conflicting_key', conflicting_key FROM case_conflicts
UNION ALL SELECT 'polio_cases', 'code_without_metadata', code_without_metadata FROM case_rules
UNION ALL SELECT 'polio_cases', 'code_without_population', code_without_population FROM case_rules
UNION ALL SELECT 'vaccination_coverage', 'missing_pol3', missing_pol3 FROM cov_rules
UNION ALL SELECT 'vaccination_coverage', 'pol3_above_100', pol3_above_100 FROM cov_rules
UNION ALL SELECT 'vaccination_coverage', 'repeated_row', repeated_row FROM cov_repeats
UNION ALL SELECT 'vaccination_coverage', 'conflicting_key', conflicting_key FROM cov_conflicts
UNION ALL SELECT 'total_population', 'missing_or_zero_cells', missing_or_zero_cells FROM pop_cells
