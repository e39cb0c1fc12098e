-- Quarantined case rows with the first failed rule.
WITH routed AS (
    SELECT entity AS country, code, year,
           CASE WHEN isnan(paralytic_cases) THEN NULL ELSE paralytic_cases END AS num_cases,
           CASE WHEN code IS NULL THEN 'null_code'
                WHEN length(code) <> 3 THEN 'bad_code_length'
                WHEN paralytic_cases IS NULL OR isnan(paralytic_cases) THEN 'missing_cases'
                WHEN paralytic_cases < 0 THEN 'negative_cases' END AS reason
    FROM polio_cases
)
SELECT * FROM routed WHERE reason IS NOT NULL
