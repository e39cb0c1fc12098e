"""A table of all editions of a file, which stores unchanged rows once.

The folder holds one committed run per edition (see :mod:`panelkit.sources.publish`) with the changes it
brought: each row that it holds more or fewer times than the edition before, and how often. An
edition that failed half-way has no commit and is ignored, so it can be recorded again.
Editions are recorded one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources.publish import committed_runs, publish_run, run_folder

CHANGES = "changes"


def record_edition(spark: SparkSession, root: str, rows: DataFrame) -> int:
    """Bring the history in ``root`` up to date with the next edition; return its number, from 1.

    Rows are the same when all columns are, NULL equal to NULL. Only changes are written.
    """
    runs = committed_runs(spark, root)
    edition = len(runs) + 1
    changed = changed_rows(rows, _changes(spark, root, runs, rows) if runs else None, edition)

    def build(run: str) -> list[str]:
        changed.write.parquet(f"{run}/{CHANGES}")
        return [CHANGES]

    publish_run(spark, root, build)
    return edition


def changed_rows(rows: DataFrame, changes: DataFrame | None, edition: int) -> DataFrame:
    """Rows that ``edition`` holds more or fewer times than the one before, with ``copies`` and ``edition``.

    ``changes`` are those of all earlier editions. They meet the new rows in a single grouping, dealt out by
    the first column: similar rows stay together and take little room on the way and in the files. All rows
    with one value there, copies included, pass through one task, which counts them as they come.
    """
    columns = rows.columns
    both = rows.select(*columns, F.lit(1).cast("long").alias("copies"), F.lit(edition).alias("edition"))
    if changes is not None:
        both = both.unionByName(changes)
    is_new = F.col("edition") == edition
    held = both.repartition(columns[0]).groupBy(*columns).agg(
        F.count_if(is_new).alias("now"), F.coalesce(F.max_by("copies", F.when(~is_new, F.col("edition"))), F.lit(0)).alias("before"))
    return (held.where("now <> before").select(*columns, F.col("now").alias("copies"), F.lit(edition).alias("edition"))
            .sortWithinPartitions(*columns))


def edition_runs(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """One row per different row and longest run of editions that hold it equally often.

    ``like`` has the columns of the recorded rows. ``copies`` is how often each edition of the run
    holds the row; ``last_edition`` is NULL while the newest one is in the run.
    """
    runs = committed_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no edition recorded under {root}")
    # A row has at most one change per edition.
    later = F.lead("edition").over(Window.partitionBy(*like.columns).orderBy("edition"))
    return (_changes(spark, root, runs, like).repartition(like.columns[0]).withColumn("last_edition", later - 1).where("copies > 0")
            .select(*like.columns, "copies", F.col("edition").alias("first_edition"), "last_edition"))


def read_edition(spark: SparkSession, root: str, edition: int, like: DataFrame) -> DataFrame:
    """The rows of one recorded edition, each as often as the edition holds it."""
    held = edition_runs(spark, root, like).where(
        (F.col("first_edition") <= edition) & (F.col("last_edition").isNull() | (F.col("last_edition") >= edition)))
    return held.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*like.columns)


def _changes(spark: SparkSession, root: str, runs: Sequence[str], like: DataFrame) -> DataFrame:
    schema = like.withColumns({"copies": F.lit(0).cast("long"), "edition": F.lit(0)}).schema
    return spark.read.schema(schema).parquet(*(f"{run_folder(root, run)}/{CHANGES}" for run in runs))
