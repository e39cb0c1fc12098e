-- Per entity, period and antigen: mean coverage, rows and band.
WITH long AS (
    SELECT entity AS country, code, year, antigen,
           CASE WHEN isnan(v) THEN NULL ELSE v END AS coverage
    FROM (SELECT entity, code, year, pol3_pct AS "Pol3", dtp3_pct AS "DTP3",
                                        mcv1_pct AS "MCV1", bcg_pct AS "BCG", hepb3_pct AS "HepB3"
                                 FROM vaccination_coverage
                                 WHERE code IS NOT NULL AND length(code) = 3)
         UNPIVOT INCLUDE NULLS (v FOR antigen IN ("Pol3", "DTP3", "MCV1", "BCG", "HepB3"))
),
g AS (
    SELECT country, code, CAST(1980 + 3 * floor((year - 1980) / 3) AS INTEGER) AS year_group, antigen,
           AVG(CAST(coverage AS DECIMAL(38, 12))) AS coverage, COUNT(*) AS rows
    FROM long WHERE coverage IS NOT NULL
    GROUP BY ALL
)
SELECT country, code, year_group,
       CAST(year_group AS VARCHAR) || '-' || CAST(year_group + 2 AS VARCHAR) AS period_label,
       antigen, coverage, rows,
       CASE WHEN coverage >= 95 THEN 'Muy Alta (≥95%)'
            WHEN coverage >= 85 THEN 'Alta (85-94%)'
            WHEN coverage >= 70 THEN 'Media (70-84%)'
            WHEN coverage >= 50 THEN 'Baja (50-69%)'
            ELSE 'Muy Baja (<50%)' END AS category
FROM g
