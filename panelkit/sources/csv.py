"""Headed CSV files: typed reads that bind columns by header name in every file.

Spark binds a CSV schema by position and takes the header of one file for all.
So files are grouped by their header, and each group is read as text, with its
columns picked by name. Every listed missing-value token becomes NULL, and only
then are values cast to their types.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Cell texts read as missing values.
NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "null")
# Files whose headers are looked up at a time.
_LOOKUPS = 16


def read_headed_csv(spark: SparkSession, path: str, columns: dict[str, tuple[str, str]],
                    null_tokens: tuple[str, ...] = NULL_TOKENS, multiline: bool = False,
                    encoding: str = "UTF-8", numbers: re.Pattern | None = None) -> DataFrame:
    """Read a headed CSV (file or folder of files), binding ``columns`` by header name.

    ``columns`` maps a header to (output name, Spark type). Files may order their
    columns differently; one that lacks a listed header is an error. Headers that match
    ``numbers`` become double columns under their own names, NULL in files without them.
    Text is kept as written: no trimming, doubled quotes inside quoted fields are
    read back as one quote. ``multiline`` allows line breaks inside quoted fields; it
    makes each file a single task, so keep it off for large single files
    that have none.
    """
    def reader():
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("quote", '"').option("escape", '"')
                .option("multiLine", multiline).option("encoding", encoding)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))

    # File names come encoded as in a URI, and a path is a pattern to Spark.
    files = sorted(re.sub(r"([][*?{}\\])", r"\\\1", unquote(f)) for f in reader().schema("line string").csv(path).inputFiles())
    if not files:
        raise ValueError(f"no CSV files under {path}")
    with ThreadPoolExecutor(_LOOKUPS) as pool:
        # Read as a row: Spark would rename headers that differ in case only.
        headers = list(pool.map(lambda file: tuple(h or "" for h in reader().option("header", False).csv(file).first() or ()), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        groups.setdefault(header, []).append(file)

    # A byte-order mark can stick to a file's first header.
    names = {header: [h.lstrip("\ufeff") for h in header] for header in groups}
    further = sorted({h for found in names.values() for h in found if numbers and numbers.fullmatch(h)} - set(columns))
    wanted = {**columns, **{h: (h, "double") for h in further}}

    def typed(header: tuple[str, ...]) -> DataFrame:
        missing = [h for h in columns if h not in names[header]]
        if missing:
            raise ValueError(f"headers not found in {groups[header][0]}: {missing}")
        # Columns are renamed by place, so that no name needs quoting or clashes in case.
        places = [f"c{i}" for i in range(len(header))]
        raw = reader().schema(", ".join(f"{p} string" for p in places)).csv(groups[header])
        out = []
        for h, (name, dtype) in wanted.items():
            text = F.col(places[names[header].index(h)]) if h in names[header] else F.lit(None).cast("string")
            value = F.when(~text.isin(*null_tokens), text)
            out.append((value if dtype == "string" else value.cast(dtype)).alias(name))
        return raw.select(*out)

    return reduce(DataFrame.union, map(typed, groups))


def write_headed_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as headed CSV files under ``path``, replacing earlier output.

    Fields holding commas, quotes or line breaks are quoted with inner quotes
    doubled; NULL is an empty field, and leading or trailing spaces are kept.
    With a ``compression`` such as ``gzip``, each file is read back by a single task.
    """
    (df.write.mode("overwrite").option("header", True).option("compression", compression)
     .option("quote", '"').option("escape", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
