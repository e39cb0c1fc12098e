"""Find passages of benchmark items in documents with Wu-Manber search over words."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import text_bytes, with_other_columns
from panelkit.operators.joins import materialized

WINDOW = 10
# Benchmark words searched for in one pass; bounds what each worker holds (about 50 MB).
PASS_WORDS = 250_000
_SEGMENT_WORDS = 1000
_SUFFIX = 4
# A-Z in lower case, digits and all characters beyond ASCII make words; the rest parts them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                            pass_words: int = PASS_WORDS) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item in the documents.

    Words are runs of letters a-z (A-Z count as these), digits and characters beyond
    ASCII. An item with fewer words is searched for as a whole.

    The search looks at the last two words of a possible occurrence. A shift table says
    how far the next place lies at which these words could end a window, mostly a whole
    window further. Where the shift is zero, the last words choose a bucket of
    candidates, which are compared word by word.

    Returns ``row`` (a struct of all input columns but the text), ``text``, ``n_words``, ``hits`` (word ranges, end exclusive, sorted and merged)
    and ``items`` (sorted ids, as text, of the items found), one row per input row. Null and
    empty texts have no words. Items without words are never found; an item without
    an id marks words but is not listed. Repeated items count once.

    A benchmark of any size is searched for in passes of at most about ``pass_words``
    words, each over all documents, with the documents written to the shared folder between passes.
    """
    segments = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")
                                ).mapInArrow(_segments(window), "item string, n long, words binary").distinct()
    total = segments.agg(F.sum("n")).first()[0] or 0
    passes = max(1, -(-total // pass_words))
    if passes > 1:
        segments = materialized(segments, "benchmark")
    found = with_other_columns(docs, text_col).select(
        "row", "text", F.lit(0).cast("long").alias("n_words"),
        F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("hits"),
        F.expr("CAST(array() AS array<string>)").alias("items"))
    schema = found.schema
    for k in range(passes):
        part = segments.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == k)
        found = found.mapInArrow(_search([(r.item, bytes(r.words)) for r in part.collect()], window), schema)
        if k < passes - 1:
            found = materialized(found, "searched")
    return found


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class PassageSearch:
    """Shift tables and buckets for all windows of the given word lists."""

    def __init__(self, items: list[list[bytes]], window: int):
        self.words: list[bytes] = []
        self._starts: list[int] = []
        # Windows of one length share tables; only items shorter than a window add lengths.
        self._tables: dict[int, tuple[int, dict, dict]] = {}
        for words in items:
            length = min(window, len(words))
            block, shifts, buckets = self._tables.setdefault(length, (min(2, length), {}, {}))
            first = len(self.words)
            self._starts.append(first)
            self.words += words
            for end in range(block, len(words) + 1):
                key = tuple(words[end - block:end])
                shifts[key] = min(shifts.get(key, length), max(0, length - end))
            for end in range(length, len(words) + 1):
                buckets.setdefault(tuple(words[max(end - _SUFFIX, end - length):end]), []).append(first + end)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(start, end, number of the item) of every occurrence in ``words``."""
        for length, (block, shifts, buckets) in self._tables.items():
            most, suffix, end = length - block + 1, min(_SUFFIX, length), length
            while end <= len(words):
                shift = shifts.get(tuple(words[end - block:end]), most)
                if shift:
                    end += shift
                    continue
                for at in buckets.get(tuple(words[end - suffix:end]), ()):
                    if self.words[at - length:at] == words[end - length:end]:
                        yield end - length, end, bisect_right(self._starts, at - 1) - 1
                end += 1


def _segments(window: int):
    """Items cut into runs of bounded length that overlap, so that no window is lost."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, text in zip(batch["item"].to_pylist(), text_bytes(batch["text"])):
                words = split_words(text)
                for at in range(0, max(len(words) - window + 1, min(1, len(words))), _SEGMENT_WORDS):
                    part = words[at:at + _SEGMENT_WORDS + window - 1]
                    out.append((item, len(part), b" ".join(part)))
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.binary()))],
                ["item", "n", "words"])
    return rows


def _search(segments: list[tuple[str | None, bytes]], window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = PassageSearch([words.split() for _, words in segments], window)
        for batch in batches:
            counts, hits, items = [], [], []
            for text, spans, known in zip(text_bytes(batch["text"]), batch["hits"].to_pylist(),
                                          batch["items"].to_pylist()):
                words = split_words(text)
                spans, known = [(x["start"], x["end"]) for x in spans], set(known)
                for start, end, item in search.find(words):
                    # Occurrences of one length come in order, so most extend the last span.
                    if spans and spans[-1][0] <= start <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                    else:
                        spans.append((start, end))
                    if segments[item][0] is not None:
                        known.add(segments[item][0])
                counts.append(len(words))
                hits.append([{"start": a, "end": b} for a, b in _merged(spans)])
                items.append(sorted(known))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(span)),
                 pa.array(items, pa.list_(pa.string()))], ["row", "text", "n_words", "hits", "items"])
    return rows


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
