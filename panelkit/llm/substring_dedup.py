"""Remove long word passages that occur more than once in a corpus."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.text import mix, text_bytes, window_hashes, word_hashes
from panelkit.operators.joins import materialized

WINDOW = 35
PERIOD = 21
_FIRST, _COPY = 2**31 - 2, 2**31 - 1  # marks in place of positions
# Difference covers: every distance modulo the period is the difference of two members.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (1, 5, 11, 24, 25, 27)}


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW, period: int = PERIOD) -> DataFrame:
    """Remove every word that lies in a repeated window of ``window`` words.

    Words are runs of anything but ASCII blanks. A window is repeated if its
    word sequence also starts anywhere else, in the same document or another;
    windows are judged on the texts as given, so all copies go.

    The search hashes short anchors only at the positions of a difference cover
    modulo ``period``. Wherever two equal windows start, one shift below
    ``period`` brings both to positions of the cover, so they share an anchor
    of ``window - period + 1`` words. Only anchors found twice are extended: the
    full windows around them are hashed (96 bits) and counted. Equal hashes of
    one Arrow batch are settled in the task and send one row on, so a passage
    in very many documents does not gather in one task. Of exact copies, which
    lose all their windows, only the first sends its windows to the others.

    Returns ``id_col``, ``text`` (kept words joined by one space), ``n_words``
    and ``n_removed``, one row per input row; other input columns are left out.
    Null and empty texts have no words. Repeated rows are copies of each other
    and lose their passages. Where ids repeat or are null, the texts are first written with a
    key for each row.
    """
    if period not in COVERS or period > window:
        raise ValueError(f"period must be one of {sorted(COVERS)} and at most {window}")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if docs.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty():
        return _without_repeats(docs, window, period).withColumnRenamed("id", id_col)
    keyed = materialized(docs.withColumn("key", F.monotonically_increasing_id()), "keyed")
    kept = _without_repeats(keyed.select(F.col("key").alias("id"), "text"), window, period).withColumnRenamed("id", "key")
    return kept.join(keyed.select("key", F.col("id").alias(id_col)), "key").select(id_col, "text", "n_words", "n_removed")


def _without_repeats(docs: DataFrame, window: int, period: int) -> DataFrame:
    """:func:`drop_repeated_passages` for ``id`` and ``text``, with ids that are unique and not null."""
    anchor = window - period + 1
    id_type = docs.schema["id"].dataType.simpleString()
    found = f"id {id_type}, place long, h1 long, h2 long, known boolean"
    texts = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    anchors = _repeated(texts.mapInArrow(_anchor_rows(anchor, period), found))
    copies = _copies(texts)
    # Both joins below ask for this; with the condition spelled out, they share one exchange.
    packed = texts.mapInArrow(_packed, f"id {id_type}, tag long, text binary").where("tag IS NOT NULL")

    def with_places(places: DataFrame, how: str) -> DataFrame:
        places = _by_document(places.union(copies))
        same = packed["id"].eqNullSafe(places["of"]) & (packed["tag"] == places["of_tag"])
        return packed.join(places, same, how).select("id", "text", "places")

    windows = _repeated(with_places(anchors, "inner").mapInArrow(_window_rows(window, anchor), found))
    return with_places(windows, "left").mapInArrow(
        _without_windows(window), f"id {id_type}, text string, n_words long, n_removed long")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the exchange, about half of what the exchange would make of them."""
    for batch in batches:
        texts = text_bytes(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([zlib.crc32(t) & 0xFFFF for t in texts], pa.int64()),
             pa.array([zlib.compress(t, 1) for t in texts], pa.binary())], ["id", "tag", "text"])


def _copies(texts: DataFrame) -> DataFrame:
    """A mark for each text that occurs more than once: ``_FIRST`` for one of them, else ``_COPY``."""
    digests = texts.select("id", F.crc32("text").bitwiseAND(0xFFFF).alias("tag"), F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"))
    groups = (digests.groupBy("digest").agg(F.min(F.struct("id", "tag")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1"))
    mark = F.when(F.struct("id", "tag").eqNullSafe(F.col("first")), _FIRST).otherwise(_COPY)
    return digests.join(groups, "digest").select("id", (F.shiftleft("tag", 32) + mark).alias("place"))


def _repeated(rows: DataFrame) -> DataFrame:
    """The rows whose hash another row has too, or that their own batch has settled."""
    same = Window.partitionBy("h1", "h2")
    return rows.withColumn("n", F.count(F.lit(1)).over(same)).where("known OR n > 1").select("id", "place")


def _by_document(rows: DataFrame) -> DataFrame:
    """Positions gathered per document; ``place`` holds the text's tag above 32 bits of position."""
    return (rows.groupBy(F.col("id").alias("of"), F.shiftright("place", 32).alias("of_tag"))
            .agg(F.collect_list(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("places")))


def _settle(batch: pa.RecordBatch, rows: list[np.ndarray], places: list[np.ndarray],
            h1: list[np.ndarray], h2: list[np.ndarray], sure: list[np.ndarray] = ()) -> pa.RecordBatch:
    """Rows for the hashes of a batch: one of each stays open, the others are known to repeat.

    ``sure`` rows are known to repeat from the start. A known row needs no partner, so
    the others get one of 65,536 short hashes, which spreads the rows of a frequent
    passage over all partitions.
    """
    row, place, first, second = (np.concatenate(x) if x else np.empty(0, np.uint64)
                                 for x in (rows, places, h1, h2))
    order = np.argsort(first, kind="stable")
    same = np.zeros(len(order), bool)
    same[1:] = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    repeat = same.copy()
    repeat[:-1] |= same[1:]
    known, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    known[order], later[order] = repeat, same
    known |= np.concatenate(sure) if sure else False
    first[later] = mix(place[later].astype(np.uint64) + mix(first[later] + row[later].astype(np.uint64))) >> np.uint64(48)
    second[later] = 0
    return pa.RecordBatch.from_arrays(
        [batch["id"].take(pa.array(row.astype(np.int32))), pa.array(place.astype(np.int64)),
         pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(known)],
        ["id", "place", "h1", "h2", "known"])


def _places(text: bytes, positions: np.ndarray) -> np.ndarray:
    return (np.uint64((zlib.crc32(text) & 0xFFFF) << 32) | positions.astype(np.uint64)).view(np.int64)


def _anchor_rows(anchor: int, period: int):
    cover = np.isin(np.arange(period), COVERS[period])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = ([], [], [], [])
            for row, text in enumerate(text_bytes(batch["text"])):
                hashes = window_hashes(word_hashes(text.split()), anchor)
                at = np.flatnonzero(np.resize(cover, len(hashes)))
                if len(at):
                    # An anchor only proposes windows, so 64 bits are enough here.
                    for column, values in zip(out, (np.full(len(at), row), _places(text, at), hashes[at],
                                                    np.zeros(len(at), np.uint64))):
                        column.append(values)
            yield _settle(batch, *out)
    return rows


def _window_rows(window: int, anchor: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = ([], [], [], [], [])
            for row, (text, near) in enumerate(zip(batch["text"].to_pylist(), batch["places"])):
                near = near.values.to_numpy()
                if _COPY in near:
                    continue
                text = zlib.decompress(text)
                words, first = word_hashes(text.split()), _FIRST in near
                # The windows that hold the anchor at p start from p + anchor - window to p.
                at = np.flatnonzero(_covered(near + anchor - window, window - anchor + 1, len(words) - window + 1) | first)
                if len(at):
                    for column, values in zip(out, (np.full(len(at), row), _places(text, at),
                                                    window_hashes(words, window)[at],
                                                    window_hashes(words, window, seed=1)[at] >> np.uint64(32),
                                                    np.full(len(at), first))):
                        column.append(values)
            yield _settle(batch, *out)
    return rows


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the positions 0 to n - 1 lie in a run of ``length`` from any start."""
    edges = np.zeros(max(n, 0) + 1, np.int64)
    np.add.at(edges, np.clip(starts, 0, max(n, 0)), 1)
    np.add.at(edges, np.clip(starts + length, 0, max(n, 0)), -1)
    return np.cumsum(edges[:-1]) > 0


def _without_windows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for text, starts in zip(batch["text"].to_pylist(), batch["places"]):
                words = zlib.decompress(text).split()
                removed = 0
                before.append(len(words))
                if starts.is_valid:
                    starts = starts.values.to_numpy()
                    whole = len(words) >= window and max(starts) >= _FIRST
                    out = _covered(starts, window, len(words)) | whole
                    removed = int(out.sum())
                    words = [w for w, x in zip(words, out.tolist()) if not x]
                texts.append(b" ".join(words))
                gone.append(removed)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()),
                 pa.array(gone, pa.int64())], ["id", "text", "n_words", "n_removed"])
    return rows
