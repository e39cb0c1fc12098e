"""Lookup joins with a checked broadcast.

A side is broadcast only after a count proves it has at most ``max_rows``
rows. Beyond the bound the join is left to the planner: a
shuffle (sort-merge) join whose skewed partitions AQE splits at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import new_run_folder

# Largest lookup side broadcast to every executor. Lookup rows here are a few
# short strings and doubles (well under 200 bytes), so this bounds a broadcast
# at roughly 100 MB.
DEFAULT_BROADCAST_ROWS = 500_000
# Bits of a key filter: 2^13 bitmaps of 2^15 bits, 32 MB however many keys there are.
_FILTER_BITS = 28


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Each task sends on one number."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its size is proven small, else ``df`` as is."""
    if max_rows > 0 and row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def possible_matches(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``df`` with a boolean ``possible``: false only where ``on`` is surely not among ``keys``.

    Each key sets the bit of its hash in bitmaps of a fixed total size, which are
    broadcast, so ``df`` stays where it is read. With n keys, a share of n / 2^28 of the
    other rows is marked too.
    """
    place = F.pmod(F.xxhash64(on), F.lit(1 << _FILTER_BITS))
    bucket, bit = F.shiftright(place, 15).alias("_bucket"), place.bitwiseAND(F.lit((1 << 15) - 1)).alias("_bit")
    bitmaps = keys.select(bucket, bit).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.substring("_bits", (F.shiftright("_bit", 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_bit") % 8).cast("int")) == 1
    return (df.select("*", bucket, bit).join(F.broadcast(bitmaps), "_bucket", "left")
            .withColumn("possible", F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bit", "_bits"))


def selective_join(df: DataFrame, keys: DataFrame, on: str, how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join wide rows to a table that holds few of their keys (``how``: inner or left_anti).

    Too many keys for a broadcast go through a shuffle join, but only with the rows
    that a key filter lets pass; all others stay where they are read. ``keys`` is read
    up to three times, so pass a written table.
    """
    if row_count_at_most(keys, max_broadcast_rows):
        return df.join(F.broadcast(keys), on, how)
    marked = possible_matches(df, keys, on)
    joined = marked.where("possible").drop("possible").join(keys, on, how)
    return joined.union(marked.where("NOT possible").select(joined.columns)) if how == "left_anti" else joined


def materialized(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the written copy.

    Used for derived tables that are read more than once (a size check and
    a join) or whose row tags must stay fixed: readers then see the same
    written rows instead of recomputing them, and an executor loss no longer
    replays their lineage. One job computes and writes the rows; a plain
    ``checkpoint()`` would compute them a second time to save them. Raises
    where no shared folder (``spark.checkpoint.dir``) is set.
    """
    folder = new_run_folder(df.sparkSession, f"written/{label}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lookup_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Equi-join ``left`` to a lookup table on same-named key columns.

    Keys compare exactly (a NULL key matches nothing) and appear once in the
    output. Duplicate right-hand keys repeat left rows, as in any join.
    """
    return left.join(bounded_broadcast(right, max_broadcast_rows), on=list(on), how=how)
