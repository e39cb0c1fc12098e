"""The corpus operators over the tables of a folder, with production parameters.

Each query reads ``<folder>/<table>.parquet`` and returns ids, counts and
digests of the operator's output, so that results can be compared and joined
without moving texts. Call the operators themselves for texts, spans and files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import find_benchmark_passages
from panelkit.llm.dialogue_perspectives import render_perspectives
from panelkit.llm.language_id import fit_language_model, identify_languages
from panelkit.llm.line_dedup import drop_shared_lines
from panelkit.llm.near_duplicates import near_duplicate_components
from panelkit.llm.packing import pack_documents
from panelkit.llm.quality_cascade import (STYLE_RULES, Rule, duplicate_lines, first_rejection, let, order_rules,
                                          repeated_words, symbols, word_chars, words_of)
from panelkit.llm.secret_ledger import secret_findings
from panelkit.llm.sharding import shard_rows
from panelkit.llm.substring_dedup import drop_repeated_passages
from panelkit.llm.token_records import read_token_records, write_token_records
from panelkit.session import new_run_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Per document: secrets by kind, and where they lie (kind:start:end).

    ``ledger`` is the folder that remembers scanned contents. With the one of an earlier run, only
    contents new since then are scanned; by default a fresh one is opened.
    """
    found = secret_findings(_read(spark, folder, "documents").select("doc_id", "text"),
                            ledger or new_run_folder(spark, "secret_ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return (found.select(F.col("row.doc_id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                         listed.alias("spans"))
            .select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped because many documents share them, digest of the rest."""
    return (drop_shared_lines(_read(spark, folder, "documents").select("doc_id", "text"))
            .select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words in passages that repeat anywhere, digest of the rest."""
    return (drop_repeated_passages(_read(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: set size and near-duplicate group, on shingles of two words."""
    return near_duplicate_components(_read(spark, folder, "documents"), shingle_words=2)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: predicted language. A quarter of the documents is held out from learning."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("row.doc_id", "lang_pred", "score")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, from the written record files: first token's place, tokens, checksum of the ids."""
    docs, out = _read(spark, folder, "documents"), new_run_folder(spark, "token_records")
    write_token_records(docs, out, tokenizer_definition("word_bpe_49k.json"), end_id=2, special_names=True)
    return read_token_records(spark, out).select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "start", "n_tokens",
        F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside passages of benchmark items, and the items found."""
    found = find_benchmark_passages(_read(spark, folder, "documents").select("doc_id", "text"),
                                    _read(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return (found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def quality(spark: SparkSession, folder: str, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per document: the measures behind the quality rules, and whether the cascade keeps it.

    ``rejected_by`` names the first rule that rejects the document. Style rules run only where the
    base rules pass, by default in the order measured on a sample. As measured times vary, a document that several
    style rules reject may name another one in the next run; pass ``rules`` to fix their order.
    """
    docs = _read(spark, folder, "documents")
    rules = order_rules(docs, STYLE_RULES) if rules is None else rules
    text, words = F.col("text"), F.col("words")
    measured = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .select("doc_id", "text", words_of(text).alias("words"))
                .select("doc_id", "text", "words", F.size("words").cast("long").alias("n_words"), word_chars(words).alias("word_chars"),
                        symbols(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"),
                        repeated_words(words).alias("n_repeat_words")))
    rejected_by = (F.when(F.col("n_words") < 20, "few_words")
                   .when(100 * F.col("n_repeat_words") > 30 * F.col("n_words"), "repeated_words")
                   .otherwise(first_rejection(text, words, rules)))
    return (measured.withColumn("rejected_by", rejected_by).drop("text", "words")
            .withColumn("base_failed", F.coalesce(F.col("rejected_by").isin("few_words", "repeated_words"), F.lit(False)))
            .withColumn("kept", F.col("rejected_by").isNull()))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens' checksum and its place in a training sequence."""
    return (pack_documents(_read(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"), end_id=1,
                           special_names=True)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset", "window", "step_group"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant, with that participant as assistant."""
    return render_perspectives(_read(spark, folder, "conversations"))


def equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its place in one of 16 shuffled shards, with equal numbers of documents."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                    F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, ["doc_id"], shards=16).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
