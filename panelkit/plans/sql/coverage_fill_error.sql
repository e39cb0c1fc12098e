-- Each known coverage value hidden in turn and estimated from the entity's others, by two methods.
WITH known AS (
    SELECT entity, year, AVG(pol3_pct) AS value
    FROM vaccination_coverage
    WHERE pol3_pct IS NOT NULL AND isfinite(pol3_pct)
      AND (entity, year) IN (SELECT (entity, year) FROM polio_cases)
    GROUP BY entity, year
),
others AS (
    SELECT h.entity, h.year, h.value, AVG(o.value) AS entity_mean,
           MAX(o.year) FILTER (WHERE o.year < h.year) AS y0, arg_max(o.value, o.year) FILTER (WHERE o.year < h.year) AS v0,
           MIN(o.year) FILTER (WHERE o.year > h.year) AS y1, arg_min(o.value, o.year) FILTER (WHERE o.year > h.year) AS v1
    FROM known h
    JOIN known o ON o.entity = h.entity AND o.year <> h.year
    GROUP BY h.entity, h.year, h.value
),
errors AS (
    SELECT 'entity_mean' AS method, year, entity_mean - value AS error FROM others
    UNION ALL
    SELECT 'interpolated', year,
           CASE WHEN y0 IS NULL THEN v1 WHEN y1 IS NULL THEN v0 ELSE v0 + (v1 - v0) * (year - y0) / (y1 - y0) END - value
    FROM others
)
SELECT method, CAST(1980 + 3 * floor((year - 1980) / 3) AS INTEGER) AS year_group,
       year_group || '-' || (year_group + 2) AS period_label, COUNT(*) AS n, AVG(error) AS bias, AVG(abs(error)) AS mean_abs_error
FROM errors
GROUP BY ALL
