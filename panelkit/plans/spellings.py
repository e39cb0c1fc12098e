"""Give each area one spelling of its name, so that joins by name find it in every table."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelkit.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join, materialized

# Characters with the Unicode property White_Space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded(name: str) -> str:
    """``name`` in composed form (NFC), lower case, with single spaces. Accents and punctuation still count."""
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name).lower()).strip(" ")


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(folded, na_action="ignore")


def entity_spellings(tables: dict[str, tuple[DataFrame, str]], leading: str) -> DataFrame:
    """Every spelling of a name in every table, with the one that should replace it.

    ``tables`` maps a table's name to its rows and name column. Names are alike if their
    folded forms are equal; the spelling with most rows in the ``leading`` table wins, ties
    going to the smallest. Returns ``source``, ``name``, ``rows`` (of the source with that name),
    ``entity`` (the winner, NULL if the leading table has no such name) and ``status``: 'same',
    'respelled' or 'unmatched'. Rows without a name are left out.

    Tables are first counted by name, so Python folds each distinct name once. The
    result is written once, as reports and rewritten tables all read it.
    """
    counts = [df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(source).alias("source"), "name", "rows") for source, (df, column) in tables.items()]
    names = counts[0]
    for more in counts[1:]:
        names = names.union(more)
    names = materialized(names.withColumn("folded", _folded("name")), "names")
    winners = (names.where(F.col("source") == leading).groupBy("folded")
               .agg(F.min(F.struct(-F.col("rows"), "name")).alias("first")).select("folded", F.col("first.name").alias("entity")))
    status = (F.when(F.isnull("entity"), "unmatched").when(F.col("entity") == F.col("name"), "same").otherwise("respelled"))
    return materialized(names.join(winners, "folded", "left").select("source", "name", "rows", "entity", status.alias("status")),
                        "spellings")


def respelled(df: DataFrame, column: str, spellings: DataFrame, source: str,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with the names in ``column`` replaced as ``spellings`` says; all rows and other columns stay.

    Only names that change are looked up, so the lookup is small and ``df`` stays in place.
    """
    changes = (spellings.where((F.col("source") == source) & (F.col("status") == "respelled"))
               .select(F.col("name").alias(column), F.col("entity").alias("_entity")))
    joined = lookup_join(df, changes, [column], max_broadcast_rows=max_broadcast_rows)
    return joined.withColumn(column, F.coalesce("_entity", column)).select(*(F.col(f"`{c}`") for c in df.columns))
