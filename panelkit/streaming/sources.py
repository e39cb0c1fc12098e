"""Streaming file sources."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARS = "*?[{"


def watch_path(path: str) -> str:
    """A path pattern the file stream source accepts for ``path``.

    The file source watches directories and glob patterns, and rejects a
    plain path to a single file. Bracketing the last character turns any
    path into a pattern that matches exactly that file or folder.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in _GLOB_CHARS):
        return path
    return _glob.escape(path[:-1]) + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, path: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or one file) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(watch_path(path))
