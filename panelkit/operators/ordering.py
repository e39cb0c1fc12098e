"""Global ordering, positions and per-group top-k without single-partition windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.joins import materialized


def global_position(df: DataFrame, order: Sequence[Column | str],
                    position: str = "position") -> DataFrame:
    """Add consecutive 1-based positions following ``order`` across the whole table.

    ``order`` should be a total order. The table is range-partitioned and
    sorted, each row is tagged with its partition and an id increasing within
    it, and the tagged rows are written to the shared folder so that the
    tags are fixed. Partition sizes (one row per partition) give each
    partition's offset, which a broadcast join adds back. No step gathers the
    table in one task.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id()))
    tagged = materialized(tagged, "positions")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # monotonically_increasing_id keeps the partition id in the upper 31 bits
    # and the row's index within the partition in the lower 33.
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(position, (F.col("_offset") + local + 1).cast("long")).drop(
        "_part", "_id", "_offset")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans this with a partial window-group limit before the shuffle, so
    each task sends at most ``k`` rows per group, however hot the group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
