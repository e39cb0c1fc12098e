-- Case-table keys without a partner row, with the case rows affected.
WITH case_codes AS (
    SELECT code AS value, COUNT(*) AS case_rows FROM polio_cases WHERE code IS NOT NULL GROUP BY code
),
case_entities AS (
    SELECT entity AS value, COUNT(*) AS case_rows FROM polio_cases GROUP BY entity
)
SELECT 'no_metadata' AS "check", value, case_rows FROM case_codes
WHERE value NOT IN (SELECT country_code FROM country_metadata)
UNION ALL
SELECT 'no_population', value, case_rows FROM case_codes
WHERE value NOT IN (SELECT country_code FROM total_population)
UNION ALL
SELECT 'no_coverage', value, case_rows FROM case_entities
WHERE value NOT IN (SELECT entity FROM vaccination_coverage)
UNION ALL
SELECT 'no_coordinates', value, case_rows FROM case_entities
WHERE value NOT IN (SELECT country FROM area_coordinates)
