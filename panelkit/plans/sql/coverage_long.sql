-- Coverage as one row per entity, year and antigen.
WITH long AS (
    SELECT entity AS country, code, year, antigen,
           CASE WHEN isnan(v) THEN NULL ELSE v END AS coverage
    FROM (SELECT entity, code, year, pol3_pct AS "Pol3", dtp3_pct AS "DTP3",
                                        mcv1_pct AS "MCV1", bcg_pct AS "BCG", hepb3_pct AS "HepB3"
                                 FROM vaccination_coverage)
         UNPIVOT INCLUDE NULLS (v FOR antigen IN ("Pol3", "DTP3", "MCV1", "BCG", "HepB3"))
)
SELECT * FROM long
