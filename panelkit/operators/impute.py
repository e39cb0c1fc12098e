"""Gap filling with group means, taken over the rows that a join would pair."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import exact, exact_ratio

# Rows that a task can sort in about 400 MB, so without spilling them to disk.
ROWS_PER_TASK = 2_000_000


def pairing_weights(left: DataFrame, right: DataFrame, keys: Sequence[str], value: str,
                    left_on: Sequence[str] | None = None) -> DataFrame:
    """Per left row, what a left join of ``left`` to ``right`` on ``keys`` would pair it with.

    Returns the left key columns with ``_m`` (right rows with that key),
    ``_c`` (those with a non-null ``value``) and ``_s`` (their exact decimal
    sum, with ``_e`` the values in it and ``_p`` the plain sum of all). In the joined table the row appears ``max(_m, 1)`` times, ``_c`` of
    them with a value, summing to ``_s``. Only the right side is reduced to
    one row per key; left rows go straight into the join, so no aggregation
    runs over the (nearly unique) left keys.
    """
    left_on = list(left_on or keys)
    rk = right.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_m"),
        F.count(value).alias("_c"),
        # 15 integer digits: room for sums of up to ~1e13 percentages.
        F.sum(exact(value)).cast("decimal(27,12)").alias("_s"),
        F.count(exact(value)).alias("_e"),
        F.sum(value).alias("_p"),
    )
    rk = rk.select(*[F.col(k).alias(lk_name) for k, lk_name in zip(keys, left_on)], "_m", "_c", "_s", "_e", "_p")
    # One row per right key still grows with the data, so it is joined by
    # shuffle rather than gathered on the driver for a broadcast.
    joined = left.select(*left_on).join(rk.hint("shuffle_merge"), left_on, "left")
    return joined.select(
        *left_on,
        F.coalesce("_m", F.lit(0)).alias("_m"),
        F.coalesce("_c", F.lit(0)).alias("_c"),
        F.coalesce("_s", F.lit(0).cast("decimal(27,12)")).alias("_s"),
        F.coalesce("_e", F.lit(0)).alias("_e"),
        F.coalesce("_p", F.lit(0.0)).alias("_p"),
    )


def with_group_means(df: DataFrame, right: DataFrame, group: str, key: str, value: str, each: bool = False) -> DataFrame:
    """``df`` with what a left join to ``right`` on (``group``, ``key``) would pair each row with, and its group's mean.

    A row whose key has ``_m`` rows in ``right`` appears ``max(_m, 1)`` times in the joined table, ``_c``
    of them with a ``value``. ``_s`` is their exact decimal sum, ``_e`` the number of values in it and
    ``_p`` the plain sum of all. ``_mean`` is the mean of the group's values over the joined table and
    ``_exact_mean`` its exact decimal (NULL where it has none). With ``each``, ``_values`` lists
    the row's values. A NULL key matches nothing.

    Both tables are dealt out by group together, once. Rows of a group then lie side by side, and
    both the pairing and the means are read off them, so neither table is moved again or written.
    A group is gone through in one task, in a single sorted pass that can spill to disk. Large tables
    are dealt out to more tasks than the session's default, so that only a very large group has to.
    """
    both = df.withColumn("_left", F.lit(True)).unionByName(
        right.where(F.col(group).isNotNull() & F.col(key).isNotNull()).select(group, key, F.col(value).alias("_value"), F.lit(False).alias("_left")),
        allowMissingColumns=True)
    same_key, same_group = Window.partitionBy(group, key), Window.partitionBy(group)
    paired = _dealt_out(both, group).withColumn("_exact", exact("_value")).select(
        *df.columns, "_left",
        F.count_if(~F.col("_left")).over(same_key).alias("_m"),
        F.count("_value").over(same_key).alias("_c"),
        F.sum("_exact").over(same_key).alias("_s"),
        F.count("_exact").over(same_key).alias("_e"),
        F.sum("_value").over(same_key).alias("_p"),
        *([F.collect_list("_value").over(same_key).alias("_values")] if each else []),
    ).where("_left").drop("_left")
    sums = paired.withColumns({f"_group{c}": F.sum(c).over(same_group) for c in ("_s", "_c", "_e", "_p")})
    return (sums.withColumn("_exact_mean", F.when(F.col("_group_e") == F.col("_group_c"), exact_ratio("_group_s", "_group_c")))
            .withColumn("_mean", F.coalesce(F.col("_exact_mean").cast("double"), F.try_divide("_group_p", "_group_c")))
            .drop("_group_s", "_group_c", "_group_e", "_group_p"))


def _dealt_out(df: DataFrame, by: str) -> DataFrame:
    """``df`` partitioned by a column, with about ``ROWS_PER_TASK`` rows in a partition or fewer."""
    tasks = math.ceil(df.count() / ROWS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(by)
    return df.repartition(tasks, by)
