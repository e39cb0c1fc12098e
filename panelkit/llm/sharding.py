"""Shuffle a table into equal shards by a permutation of its row numbers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import mix
from panelkit.operators.ordering import global_position

ROUNDS = 6


def shard_rows(rows: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Give every row a ``shard`` (from 0) and a ``slot`` in it (gapless from 0), at random but reproducibly.

    Rows are numbered by ``order`` over the whole table, so neither files nor partitions
    matter. A Feistel network permutes the numbers, and a number's image fixes its place:
    images are dealt to the shards in turn, so their sizes differ by one row at most. Each
    place can be computed without the table: see :func:`places` and :func:`row_numbers`.

    Returns ``row`` (a struct of all input columns, so no name can clash), ``number`` (from
    0), ``shard`` and ``slot``. Nulls in ``order`` come first. Rows that tie are numbered by a hash
    of their content; equal rows can stand in for each other. An empty table stays empty.
    The rows cross the network once to be numbered: pass the columns that are needed.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    numbered = global_position(rows.select(row.alias("row")), [*(F.asc_nulls_first(F.col("row")[c]) for c in order),
                                                               F.xxhash64("row")], "number")
    n = numbered.count()

    @F.pandas_udf("long")
    def image(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy() - 1, n, seed))

    return (numbered.select("row", F.col("number") - 1, image("number").alias("image")).toDF("row", "number", "image")
            .select("row", "number", F.pmod("image", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("image") / shards).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of :func:`shard_rows` with a subfolder per shard, each file in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def places(numbers: np.ndarray, n: int, shards: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of the rows with these numbers in a table of ``n`` rows."""
    image = permuted(numbers, n, seed)
    return image % shards, image // shards


def row_numbers(shard: np.ndarray, slot: np.ndarray, n: int, shards: int, seed: int = 0) -> np.ndarray:
    """Numbers of the rows in these places: the inverse of :func:`places`."""
    return permuted(np.asarray(slot) * shards + shard, n, seed, inverse=True)


def permuted(numbers: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Images of numbers from 0 to n - 1 under a permutation of these numbers that ``seed`` chooses.

    The network permutes 2^(2k) numbers, at most four times as many as needed. An image
    beyond the range is permuted again until it falls inside; this cycle leads back to
    the start at the latest, so it ends.
    """
    half = max(1, ((max(n, 1) - 1).bit_length() + 1) // 2)
    out = _network(np.asarray(numbers).astype(np.uint64), half, seed, inverse)
    while len(beyond := np.flatnonzero(out >= n)):
        out[beyond] = _network(out[beyond], half, seed, inverse)
    return out.astype(np.int64)


def _network(x: np.ndarray, half: int, seed: int, inverse: bool) -> np.ndarray:
    mask, width = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(mix(np.array([seed], np.int64).astype(np.uint64)) + np.arange(1, ROUNDS + 1, dtype=np.uint64))
    left, right = x >> width, x & mask
    if inverse:
        for key in keys[::-1]:
            left, right = right ^ (mix(left + key) & mask), left
    else:
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
    return left << width | right
