"""Streaming jobs over arriving case (and coverage) rows.

Each job reads the raw rows with the file stream source, keeps its progress
in a checkpoint folder and writes output so that a stop and restart (or a
replayed micro-batch) neither loses nor repeats rows:

* the enriched panel is appended through the file sink, whose commit log
  makes every micro-batch visible exactly once;
* group rates are a stateful streaming aggregation whose running totals
  live in the checkpoint's state store;
* quarantine routing uses ``foreachBatch`` and writes one folder per batch
  id, so a replayed batch overwrites its own output;
* group rates and the period summary publish a whole new version after each
  batch. Readers take the newest committed one, never one being written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.joins import DEFAULT_BROADCAST_ROWS, row_count_at_most
from panelkit.plans.panel import enriched_panel, population_long
from panelkit.plans.periods import SUMMARY_COLUMNS, period_summary_from_panel
from panelkit.plans.quality import quarantined_view, route_cases
from panelkit.plans.rates import group_year_rates
from panelkit.sources.publish import COMMITS, publish_run, read_published
from panelkit.sources.tables import (CASES_SCHEMA, COVERAGE_SCHEMA, PanelPaths, cases_working,
                                     coverage_working, read_metadata, read_population_wide)
from panelkit.streaming.sources import stream_table


def _run_to_end(writer) -> None:
    """Process everything available now, in as many micro-batches as the source allows."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _static_lookups(spark: SparkSession, paths: PanelPaths) -> tuple[DataFrame, DataFrame]:
    return (read_metadata(spark, paths.metadata),
            population_long(read_population_wide(spark, paths.population)))


def stream_enriched_panel(spark: SparkSession, paths: PanelPaths, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Append the enriched row of every arriving case row to the Parquet table ``output``."""
    cases = cases_working(stream_table(spark, paths.cases, CASES_SCHEMA, max_files_per_trigger))
    metadata, population = _static_lookups(spark, paths)
    enriched = enriched_panel(cases, metadata, population, max_broadcast_rows)
    _run_to_end(enriched.writeStream.format("parquet").outputMode("append")
                .option("path", output).option("checkpointLocation", checkpoint))


def stream_group_year_rates(spark: SparkSession, paths: PanelPaths, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Keep ``output`` current with the income group and year rates of all rows seen so far.

    The running sums and counts are streaming aggregation state. After each
    batch the complete (small, groups x years) result is published whole;
    read it with :func:`latest_version`. A replayed batch publishes the same
    rates again, from the same state.
    """
    cases = cases_working(stream_table(spark, paths.cases, CASES_SCHEMA, max_files_per_trigger))
    metadata, population = _static_lookups(spark, paths)
    rates = group_year_rates(enriched_panel(cases, metadata, population, max_broadcast_rows))

    def write(batch: DataFrame, batch_id: int) -> None:
        _publish_version(spark, batch, output, batch_id)

    _run_to_end(rates.writeStream.outputMode("complete").foreachBatch(write)
                .option("checkpointLocation", checkpoint))


def stream_quarantine_cases(spark: SparkSession, paths: PanelPaths, clean: str, quarantine: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Route arriving case rows to ``clean`` (unchanged) or ``quarantine`` (with reason).

    Each micro-batch writes ``batch_id=<n>`` folders in both tables; a replay
    of the batch overwrites them, so no row is lost, repeated or doubly routed.
    """
    raw = stream_table(spark, paths.cases, CASES_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = route_cases(batch).persist()
        try:
            (routed.where(F.col("reason").isNull()).drop("reason")
             .write.mode("overwrite").parquet(f"{clean}/batch_id={batch_id}"))
            (quarantined_view(routed)
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        finally:
            routed.unpersist()

    _run_to_end(raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All ``batch_id=<n>`` folders of a table written by a streaming job, without the id."""
    return spark.read.parquet(path).drop("batch_id")


# Stored rows of the streaming period summary are split into this many entity
# buckets, so that a batch reads back only the buckets of the entities it touched.
STATE_BUCKETS = 64
STATE_CASES_SCHEMA = "country string, code string, year int, num_cases double, batch_id int, bucket int"
STATE_COVERAGE_SCHEMA = "country string, code string, year int, pol3 double, batch_id int, bucket int"


def stream_period_summary(spark: SparkSession, paths: PanelPaths, output: str, state: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Keep a period summary current while case and coverage rows arrive.

    A new row can change its entity's mean coverage and so every filled value
    and period row of that entity. Each batch therefore (1) stores its raw
    rows under ``state`` by batch id and entity bucket, (2) recomputes the
    summary of the entities it touched from all their stored rows, reading
    only their buckets, and (3) publishes the newest version without those entities
    plus their new rows. A batch that touches more entities than can be
    broadcast renews its buckets whole, so stored rows need not be moved to
    pick entities. A replayed batch replaces the same entities with the
    same rows, so it may start from its own earlier version. Read the result
    with :func:`latest_version`.
    """
    cases = cases_working(stream_table(spark, paths.cases, CASES_SCHEMA, max_files_per_trigger))
    coverage = coverage_working(stream_table(spark, paths.coverage, COVERAGE_SCHEMA,
                                             max_files_per_trigger))
    arriving = cases.select(F.lit("cases").alias("source"), "country", "code", "year", "num_cases",
                            F.lit(None).cast("double").alias("pol3")).unionByName(
        coverage.select(F.lit("coverage").alias("source"), "country", "code", "year",
                        F.lit(None).cast("double").alias("num_cases"), "pol3"))
    metadata, population = _static_lookups(spark, paths)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", _bucket())
        # Clustering by bucket writes few files per bucket and batch; the
        # rebalance lets AQE split a bucket that holds a hot entity over
        # several tasks instead of sending it all to one.
        for kind, value in (("cases", "num_cases"), ("coverage", "pol3")):
            (batch.where(F.col("source") == kind).select("country", "code", "year", value, "bucket")
             .hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{state}/{kind}/batch_id={batch_id}"))
        stored_cases = spark.read.schema(STATE_CASES_SCHEMA).parquet(f"{state}/cases").where(F.col("batch_id") <= batch_id)
        stored_coverage = spark.read.schema(STATE_COVERAGE_SCHEMA).parquet(f"{state}/coverage").where(F.col("batch_id") <= batch_id)
        arrived = (stored_cases.select("country", "bucket", "batch_id").unionByName(stored_coverage.select("country", "bucket", "batch_id"))
                   .where(F.col("batch_id") == batch_id))
        buckets = [r.bucket for r in arrived.select("bucket").distinct().collect()]  # at most STATE_BUCKETS
        touched = arrived.select("country").distinct()
        few = row_count_at_most(touched, max_broadcast_rows)

        def renewed(rows: DataFrame) -> DataFrame:
            rows = rows.where(F.col("bucket").isin(buckets)).drop("batch_id", "bucket")
            return rows.join(F.broadcast(touched), ["country"], "left_semi") if few else rows

        enriched = enriched_panel(renewed(stored_cases), metadata, population, max_broadcast_rows)
        fresh = period_summary_from_panel(enriched, renewed(stored_coverage))
        if batch_id > 0:
            previous = latest_version(spark, output)
            kept = previous.join(F.broadcast(touched), ["country"], "left_anti") if few else previous.where(~_bucket().isin(buckets))
            fresh = kept.unionByName(fresh)
        _publish_version(spark, fresh.select(*SUMMARY_COLUMNS), output, batch_id)

    _run_to_end(arriving.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("country"), F.lit(STATE_BUCKETS)).cast("int")


def latest_version(spark: SparkSession, output: str) -> DataFrame:
    """The newest committed version of a streaming output; versions being written are ignored."""
    commits = spark.read.schema("run_id string").json(f"{output}/{COMMITS}")
    return read_published(spark, output, "rows", commits.select(F.max("run_id")).first()[0])


def _publish_version(spark: SparkSession, rows: DataFrame, output: str, batch_id: int) -> None:
    """Write ``rows`` to a folder of their own, then commit it. Run ids sort by batch."""
    def build(folder: str) -> list[str]:
        rows.write.parquet(f"{folder}/rows")
        return ["rows"]

    publish_run(spark, output, build, run_id=f"{batch_id:012d}-{uuid.uuid4().hex}")
