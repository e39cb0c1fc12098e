"""panelkit: entity-by-year panel analytics on Apache Spark.

The library turns raw panel inputs (case counts, immunization coverage,
population, area metadata and coordinates) into the tables behind a
vaccination dashboard: enriched and gap-filled panels, group rates, stacked
series, period summaries, map overlays and animation frames. Every step is a
lazy DataFrame transformation, so Catalyst and AQE plan the joins, shuffles
and aggregations for whatever cluster runs them.
"""

__version__ = "0.1.0"
