"""Words and window hashes of whole texts, shared by the text operators.

Texts travel to Python in Arrow batches, whose bytes Spark bounds
(``spark.sql.execution.arrow.maxBytesPerBatch``). Everything here works on
UTF-8 bytes: ``bytes.split`` and ``bytes.strip`` treat exactly the ASCII blanks
(space, tab to carriage return) as white space, and ``bytes.lower`` changes
exactly A-Z.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xBF58476D1CE4E5B9)
_K3 = np.uint64(0x94D049BB133111EB)


def with_other_columns(docs: DataFrame, text_col: str) -> DataFrame:
    """``text``, and ``row``: a struct of all other columns, which can't clash with new ones."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    return docs.select(others.alias("row"), F.col(text_col).alias("text"))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _K2
    x = (x ^ (x >> np.uint64(27))) * _K3
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes.

    Runs are joined from runs of 1, 2, 4, ... words, so the cost per word grows
    with the logarithm of ``length``. Different seeds give independent hashes.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    power, size = mix(hashes + np.uint64(seed)), 1
    out, done = None, 0
    while True:
        if length & size:
            if out is None:
                out = power
            else:
                n = len(hashes) - done - size + 1
                out = mix(out[:n] * _K1 + power[done:done + n])
            done += size
        if done == length:
            return out[:len(hashes) - length + 1]
        power, size = mix(power[:-size] * _K1 + power[size:]), size * 2
