"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, folder), where ``folder`` holds the ``benchmark`` table, and returns the
documents that go on. ``run`` writes each stage's result to the shared folder, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import find_benchmark_passages
from panelkit.llm.line_dedup import drop_shared_lines
from panelkit.llm.near_duplicates import near_duplicate_components
from panelkit.llm.packing import pack_documents
from panelkit.llm.quality_cascade import quality_verdicts
from panelkit.llm.queries import tokenizer_definition
from panelkit.operators.joins import materialized, selective_join


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_verdicts(docs).where("rejected_by IS NULL").select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long lines that many of them share."""
    return (drop_shared_lines(docs).select("row.*", "text").withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once.

    Ids can repeat or be missing, so rows are grouped and dropped by a key of their
    own. It is written with them, which keeps it the same in every later read. A row
    without an id stays only if its whole group has none.
    """
    keyed = materialized(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed")
    groups = near_duplicate_components(keyed.select("key", "row.text"), id_col="key").select("key", "component_id")
    groups = materialized(groups.join(keyed.select("key", "row.doc_id"), "key"), "groups")
    kept = (groups.groupBy("component_id")
            .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias("first")).select("first.key"))
    dropped = materialized(groups.select("key").join(kept, "key", "left_anti"), "dropped")
    return selective_join(keyed, dropped, "key", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return (find_benchmark_passages(docs, benchmark).where(F.size("hits") == 0)
            .select("row.*", "text").select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training windows, a row per piece."""
    return pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; the last one's result, read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
