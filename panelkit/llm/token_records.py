"""Write token ids as length-delimited, checksummed records, and read them back."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.tokens import encoder

SHARD_BYTES = 64_000_000
# A writing worker holds little else, so it can remember more words than the encoder does by itself.
KNOWN_WORDS = 400_000
_NO_ID = 0xFFFFFFFF


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                        text_col: str = "text", shard_bytes: int = SHARD_BYTES, special_names: bool = False) -> DataFrame:
    """Encode every text, append ``end_id`` and write the records below ``folder`` in id order.

    ``tokenizer`` is the content of a ``tokenizers`` file; with ``special_names``, names of its
    special tokens in a text become their ids. ``folder`` must be new and
    in reach of all executors (a path or URI that pyarrow can open). Each task
    writes shards of about ``shard_bytes`` under names of its own attempt; only
    shards named in the index, which Spark commits at the end, count.

    A record is: length of the payload (8 bytes), masked CRC of these bytes (4), the
    payload, masked CRC of the payload (4), all little-endian. CRC-32 is masked as
    in common record formats: rotated right by 15 bits, plus a constant. The payload
    is the length of the id's text (4 bytes), that text, the width of a token id
    (1 byte; 2 if the vocabulary allows, else 4) and the token ids.

    The index, ``<folder>/index`` (Parquet), has a row per record with its shard,
    byte offset, length and number of tokens, for reads in any order. It is returned.
    Null and empty texts give a record with the end id alone; null ids come first and
    stay null. Repeated rows give repeated records.
    """
    ordered = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                          F.col(id_col).alias("by")).orderBy("by", F.crc32("text")).select("id", "text")
    rows = ordered.mapInArrow(_writer(f"{folder}/shards", tokenizer, end_id, shard_bytes, special_names),
                              "part int, shard int, file string, id string, offset long, length long, n_tokens long")
    rows.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(rows.schema).parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of ``folder``: ``id`` (text), ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all records before it, and ``ids`` holds the token
    ids as little-endian unsigned 32-bit integers. Both come from the shards, whose
    checksums are verified; the index names the shards and their order.
    """
    index = spark.read.parquet(f"{folder}/index")
    shards = index.groupBy("part", "shard", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).select("file", "start")
    # One shard a task at most: an exact number of partitions is not merged again.
    tasks = max(1, index.select("file").distinct().count())
    return shards.repartition(tasks).mapInArrow(_reader(f"{folder}/shards"),
                                                "id string, start long, n_tokens long, ids binary")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))])


def payloads(stream) -> Iterator[bytes]:
    """The payloads of a shard in order; raises on a damaged or cut record."""
    while head := stream.read(12):
        if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
            raise ValueError("damaged record length")
        size = struct.unpack("<Q", head[:8])[0]
        body = stream.read(size + 4)
        if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
            raise ValueError("damaged record")
        yield body[:size]


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    # Spark writes local URIs with one slash too.
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return pa.fs.FileSystem.from_uri(folder)


def _writer(folder: str, tokenizer: str, end_id: int, shard_bytes: int, special_names: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        codes = encoder(tokenizer, special_names, KNOWN_WORDS)
        width = 2 if max(codes.size, end_id + 1) <= 1 << 16 else 4
        kind, end = (np.dtype(f"<u{width}"), struct.pack("<I", end_id))
        part, attempt, shard, out = TaskContext.get().partitionId(), uuid.uuid4().hex, -1, None
        store.create_dir(path, recursive=True)
        try:
            for batch in batches:
                rows = []
                texts = [t or "" for t in batch["text"].to_pylist()]
                for name, ids in zip(batch["id"].to_pylist(), codes.encode(texts)):
                    if out is None or out.tell() >= shard_bytes:
                        if out is not None:
                            out.close()
                        shard += 1
                        file = f"{part:06d}-{shard:04d}-{attempt}.rec"
                        out = store.open_output_stream(f"{path}/{file}")
                    ids = np.frombuffer(ids + end, "<u4")
                    key = (name or "").encode()
                    record = frame(b"".join([struct.pack("<I", _NO_ID if name is None else len(key)), key,
                                             bytes([width]), ids.astype(kind).tobytes()]))
                    rows.append((part, shard, file, name, out.tell(), len(record), len(ids)))
                    out.write(record)
                if rows:
                    columns = [pa.array(x) for x in zip(*rows)]
                    kinds = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([c.cast(k) for c, k in zip(columns, kinds)],
                                                     ["part", "shard", "file", "id", "offset", "length", "n_tokens"])
        finally:
            if out is not None:
                out.close()
    return write


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{file}", buffer_size=1 << 20) as stream:
                    for payload in payloads(stream):
                        length = struct.unpack("<I", payload[:4])[0]
                        at = 4 + (0 if length == _NO_ID else length)
                        ids = np.frombuffer(payload, f"<u{payload[at]}", offset=at + 1).astype("<u4")
                        rows.append((None if length == _NO_ID else payload[4:at].decode(), start, len(ids), ids.tobytes()))
                        start += len(ids)
                        size += 4 * len(ids)
                        if size > 16_000_000:
                            yield _record_rows(rows)
                            rows, size = [], 0
                if rows:
                    yield _record_rows(rows)
    return read


def _record_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["id", "start", "n_tokens", "ids"])
