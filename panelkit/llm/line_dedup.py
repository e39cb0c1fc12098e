"""Drop lines that many documents share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.text import text_bytes, with_other_columns

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines found in many documents, except from the last of them.

    A line's key is the line without ASCII blanks at its ends and with A-Z in
    lower case. A key of at least ``min_chars`` characters in at least
    ``min_documents`` documents loses all its lines, except those in the
    document with the largest id that holds it. The other lines stay in their
    order, joined by a newline.

    Returns ``row`` (a struct of all input columns but the text, so no name can clash),
    ``text`` (what is left), ``n_lines`` (before) and ``n_dropped``, one row per input row. A
    null or empty text is one empty line. Rows that repeat an id count as one
    document when a key's documents are counted, and each gets its own text. A
    null id is no document: it neither adds to a count nor loses lines.

    Only key hashes are exchanged to count documents; the texts are exchanged
    once, to take out the dropped positions.
    """
    texts = with_other_columns(docs, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    texts = texts.withColumn("id", F.col("row")[id_col]).withColumn("crc", F.crc32("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    lines = texts.where("id IS NOT NULL").select("id", "crc", "text").mapInArrow(
        _long_lines(min_chars), f"id {id_type}, crc long, position int, key binary")
    shared = (lines.groupBy("key").agg(F.countDistinct("id").alias("documents"), F.max("id").alias("keeper"))
              .where(F.col("documents") >= min_documents))
    dropped = (lines.join(shared, "key").where("id <> keeper")
               .groupBy("id", "crc").agg(F.collect_set("position").alias("dropped")))
    return texts.join(dropped, ["id", "crc"], "left").select("row", "text", "dropped").mapInArrow(
        _without_lines, T.StructType([texts.schema["row"], T.StructField("text", T.StringType()),
                                      T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))


def _long_lines(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, positions, found = [], [], []
            for row, text in enumerate(text_bytes(batch["text"])):
                for position, line in enumerate(text.split(b"\n")):
                    # A character takes at least one byte, so few bytes settle it.
                    if len(line) >= min_chars:
                        key = line.strip().lower()
                        if len(key.decode()) >= min_chars:
                            rows.append(row)
                            positions.append(position)
                            found.append(hashlib.blake2b(key, digest_size=16).digest())
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(at), batch["crc"].take(at), pa.array(positions, pa.int32()),
                 pa.array(found, pa.binary())], ["id", "crc", "position", "key"])
    return keys


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, before, gone = [], [], []
        for text, dropped in zip(text_bytes(batch["text"]), batch["dropped"].to_pylist()):
            lines = text.split(b"\n")
            out = set(dropped or ())
            texts.append(b"\n".join(x for i, x in enumerate(lines) if i not in out) if out else text)
            before.append(len(lines))
            gone.append(len(out))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()),
             pa.array(gone, pa.int64())], ["row", "text", "n_lines", "n_dropped"])
