"""Pack tokenized documents into training windows of several lengths."""

from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.tokens import encoder
from panelkit.operators.joins import materialized

WINDOWS = (256, 512, 1024, 2048)
STEP_TOKENS = 65_536
# Documents and tokens packed together; what does not fill a window moves on to the next lot.
_LOT_PIECES = 20_000
_LOT_TOKENS = 4_000_000
# A sequence id holds its task above these bits.
_TASK_SHIFT = 33


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS,
                   special_names: bool = False) -> DataFrame:
    """Encode every text, append ``end_id`` and lay the tokens out in full windows.

    ``windows`` are the context sizes, ascending. A document belongs to the smallest
    one that holds it; one beyond the largest is cut into full windows, and its rest
    is routed by its length. Each window opens with the longest document left, and
    the gap behind it is filled from the shorter sizes: with the longest document
    that fits, again and again, and at last with the start of a longer one, whose
    rest stays in play. So every window is full but the last of each task.

    Windows of one size are numbered across all tasks and dealt to ``step_group``s of
    ``step_tokens`` tokens, so each training step costs the same whatever the size of its
    windows; only the last group of each size can be short.

    Returns a row per piece: ``id_col``, ``start`` (in its document), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` (in its
    sequence), ``window`` and ``step_group``. With ``special_names``, names of special tokens in a text
    become their ids. Null and empty texts are the end id alone;
    repeated rows are packed as often as they occur; null ids stay null. Rows are
    packed where they are read, without a shuffle, and written once, so that all
    numbers belong to the same packing.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = materialized(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_pieces(tokenizer, end_id, tuple(windows), special_names),
                    f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                    "sequence_id long, offset long, window int, number long"), "pieces")
    task = F.shiftright("sequence_id", _TASK_SHIFT).alias("task")
    before = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (pieces.groupBy(task, "window").agg((F.max("number") + 1).alias("n"))
               .select("task", "window", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    # Groups of the sizes take turns in the numbering, so no two share a number.
    sizes = F.array(*map(F.lit, windows))
    per_step = F.greatest(F.lit(1), F.floor(F.lit(step_tokens) / F.col("window")))
    group = F.floor((F.col("earlier") + F.col("number")) / per_step) * len(windows) + F.array_position(sizes, F.col("window")) - 1
    return (pieces.withColumn("task", task).join(F.broadcast(earlier), ["task", "window"])
            .select(F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window",
                    group.cast("long").alias("step_group")))


class Packer:
    """Packs documents as they come. ``flush`` returns the pieces of full windows."""

    def __init__(self, windows: tuple[int, ...], first_id: int = 0):
        self._windows = windows
        self._lengths: list[tuple[int, int]] = []  # (tokens, key), ascending
        self._parts: dict[int, tuple] = {}  # key -> (document, start, ids, tokens of the document)
        self._key = 0
        self._sequence = first_id
        self._numbers = dict.fromkeys(windows, 0)  # window -> how many there are
        self._out: list[tuple] = []
        self.tokens = 0

    def __len__(self) -> int:
        return len(self._lengths)

    def add(self, document, ids: bytes) -> None:
        total, most, at = len(ids) // 4, self._windows[-1], 0
        while total - at >= most:
            self._emit([(document, at, ids[4 * at:4 * (at + most)], total)], most)
            at += most
        if at < total:
            self._keep(document, at, ids[4 * at:], total)

    def _keep(self, document, start: int, ids: bytes, total: int) -> None:
        self._key += 1
        self._parts[self._key] = (document, start, ids, total)
        insort(self._lengths, (len(ids) // 4, self._key))
        self.tokens += len(ids) // 4

    def _take(self, place: int) -> tuple:
        length, key = self._lengths.pop(place)
        self.tokens -= length
        return self._parts.pop(key)

    def flush(self, last: bool = False) -> list[tuple]:
        while self._lengths and (last or self.tokens >= self._windows[-1]):
            content = [self._take(-1)]
            length = len(content[0][2]) // 4
            window = next(w for w in self._windows if w >= length)
            room = window - length
            while room and self._lengths:
                fits = bisect_left(self._lengths, (room + 1, 0))
                part = self._take(max(fits - 1, 0))
                if not fits:
                    document, start, ids, total = part
                    part = (document, start, ids[:4 * room], total)
                    self._keep(document, start + room, ids[4 * room:], total)
                content.append(part)
                room -= len(part[2]) // 4
            self._emit(content, window)
        out, self._out = self._out, []
        return out

    def _emit(self, content: list[tuple], window: int) -> None:
        number, offset = self._numbers[window], 0
        self._numbers[window] += 1
        for document, start, ids, total in content:
            length = len(ids) // 4
            self._out.append((document, start, length, ids, total, self._sequence, offset, window, number))
            offset += length
        self._sequence += 1


def _pieces(tokenizer: str, end_id: int, windows: tuple[int, ...], special_names: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, end = encoder(tokenizer, special_names), struct.pack("<I", end_id)
        packer = Packer(windows, TaskContext.get().partitionId() << _TASK_SHIFT)
        kind = pa.int64()
        for batch in batches:
            kind = batch["id"].type
            texts = [t or "" for t in batch["text"].to_pylist()]
            for name, ids in zip(batch["id"].to_pylist(), codes.encode(texts)):
                packer.add(name, ids + end)
                if len(packer) >= _LOT_PIECES or packer.tokens >= _LOT_TOKENS:
                    yield from _batches(packer.flush(), kind)
        yield from _batches(packer.flush(last=True), kind)
    return rows


def _batches(rows: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "number"]
    long = pa.int64()
    kinds = [kind, long, long, pa.binary(), long, long, long, pa.int32(), long]
    for at in range(0, len(rows), 5000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows[at:at + 5000]), kinds)], names)
