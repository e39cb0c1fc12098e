"""Group near-duplicate documents by the similarity of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import mix, text_bytes, window_hashes, word_hashes
from panelkit.operators.components import connected_components
from panelkit.operators.joins import materialized, selective_join

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK = 1000

# A sketch has one 16-bit register per bucket: the leading zeros of the bucket's
# smallest hash (6 bits) and the 10 bits that follow its first one.
_REGISTERS = 256
_MANTISSA = 10
# Two sets with a similarity of 0.8 agree on all registers of a band with
# probability 0.8^5 = 0.33, and miss each other in all 51 bands with 1.5e-9.
_BAND = 5
_SALTS = mix(np.arange(1, _REGISTERS + 1, dtype=np.uint64))
# Six and a half standard deviations of an estimate from 256 registers at 0.8.
_MARGIN = 0.165


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                              block: int = BLOCK) -> DataFrame:
    """Link documents whose shingle sets are similar and label the linked groups.

    A document's set holds its distinct runs of ``shingle_words`` words (anything
    but ASCII blanks, A-Z in lower case); a shorter text has one shingle, all its
    words. Two documents are linked if 100 x intersection >= ``min_percent`` x union.

    1. Equal sets collapse to the smallest id that has them, so exact copies cost
       one row each from here on.
    2. HyperMinHash registers, cut into bands, propose candidates: documents that
       agree on a band are tied to the smallest id of that band's group. What is
       tied together is a family; all links lie within families.
    3. Each member is compared with the head of its family on the full sets. Those
       that are not linked to it are compared with all members, in blocks of at
       most about ``block`` documents a side, so a family of any size is split over
       tasks and no pairs are sent anywhere. A register estimate, corrected for
       chance collisions, skips comparisons that can't reach the threshold.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that can be
    reached over links) and ``kept`` (true for that document), one row per input row.
    Null and empty texts have an empty set and are linked with nothing. Rows that
    repeat an id are one document with several texts: they share a component. A null
    id can be a copy but never names a component; alone it keeps a null component.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = materialized(texts.mapInArrow(_set_rows(shingle_words),
                                         f"id {id_type}, n_shingles long, same binary, bands array<long>"), "sets")
    classes = (sets.where("id IS NOT NULL AND n_shingles > 0").groupBy("same")
               .agg(F.min(F.struct("id", "bands")).alias("first")).select("same", "first.*"))
    buckets = classes.select(F.explode("bands").alias("band"), "id")
    heads = buckets.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    ties = buckets.join(heads, "band").where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    families = materialized(connected_components(ties).select(F.col("node").alias("id"),
                                                              F.col("component").alias("family")), "families")

    # Texts outside families stay where they are read.
    members = materialized(selective_join(texts, families, "id").select("id", "text", "family").mapInArrow(
        _member_rows(shingle_words), f"id {id_type}, family {id_type}, sketch binary, shingles binary"), "members")
    links = _links(members, id_type, min_percent, block)
    components = connected_components(links).withColumnRenamed("node", "first_id")
    return (sets.join(classes.select("same", F.col("id").alias("first_id")), "same", "left")
            .join(components, "first_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "first_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _links(members: DataFrame, id_type: str, min_percent: int, block: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect exactly what links within families connect."""
    head = (members.where("id = family").dropDuplicates(["family"])
            .select("family", F.col("sketch").alias("head_sketch"), F.col("shingles").alias("head_shingles")))
    near = materialized(members.where("id <> family").join(head, "family").mapInArrow(
        _head_rows(min_percent), f"id {id_type}, family {id_type}, near boolean"), "near")
    to_head = near.where("near").select(F.col("id").alias("a"), F.col("family").alias("b"))

    rest = near.where("NOT near").select("id", "family").distinct()
    parts = lambda n: F.ceil(F.col(n) / F.lit(block)).cast("int")
    sizes = (members.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
             .join(rest.groupBy("family").agg(F.count(F.lit(1)).alias("n_rest")), "family")
             .select("family", parts("n").alias("columns"), parts("n_rest").alias("rows")))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed = (members.join(sizes, "family").join(rest.withColumn("apart", F.lit(True)), ["id", "family"], "left")
              .withColumn("apart", F.coalesce("apart", F.lit(False))))
    columns = placed.select("family", part("columns").alias("column"), every("rows").alias("row"),
                            "id", "apart", F.lit(False).alias("asks"), "sketch", "shingles")
    rows = placed.where("apart").select("family", every("columns").alias("column"), part("rows").alias("row"),
                                        "id", "apart", F.lit(True).alias("asks"), "sketch", "shingles")
    # The joins above leave a family in one task; only an exchange by block spreads it.
    among = (columns.union(rows).repartition("family", "column", "row").groupBy("family", "column", "row")
             .applyInArrow(_block_links(min_percent), f"a {id_type}, b {id_type}"))
    return to_head.union(among)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles."""
    words = word_hashes(text.lower().split())
    size = min(shingle_words, len(words))
    return np.unique(window_hashes(words, size, seed=size)) if size else np.empty(0, np.uint64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty set of 64-bit hashes.

    The first 8 bits of a hash choose its bucket, whose smallest hash fills the
    register. A bucket without hashes takes the smallest of all hashes under an
    order of its own, so small sets fill all registers too, and each register of
    two sets agrees with the probability of their similarity.
    """
    bucket = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    smallest = np.zeros(_REGISTERS, np.uint64)
    smallest[bucket[first]] = hashes[first] << np.uint64(8)
    empty = np.ones(_REGISTERS, bool)
    empty[bucket[first]] = False
    if empty.any():
        smallest[empty] = mix(hashes[None, :] ^ _SALTS[empty][:, None]).min(axis=1)
    top = (smallest >> np.uint64(11)).astype(np.int64)  # 53 bits, which a double holds exactly
    length = np.frexp(top.astype(np.float64))[1].astype(np.int64)
    shift = length - 1 - _MANTISSA
    after = np.where(shift >= 0, top >> np.maximum(shift, 0), top << np.maximum(-shift, 0))
    return ((53 - length) << _MANTISSA | after & ((1 << _MANTISSA) - 1)).astype(np.uint16)


def register_masses(n: np.ndarray) -> np.ndarray:
    """For sets of ``n`` hashes, how likely a register has each count of leading zeros (a row per set)."""
    load = np.maximum(np.asarray(n, float) / _REGISTERS, 1)[..., None]
    zeros = 2.0 ** -np.arange(54)
    return np.exp(-load * zeros / 2) - np.exp(-load * zeros)


def estimate(registers: np.ndarray, other: np.ndarray, masses: np.ndarray, other_mass: np.ndarray) -> np.ndarray:
    """Similarity of many sketches to one, without the agreement that chance explains."""
    agree = np.count_nonzero(registers == other, axis=1) / _REGISTERS
    chance = masses @ other_mass / (1 << _MANTISSA)
    return (agree - chance) / (1 - chance)


def _bands(registers: np.ndarray) -> np.ndarray:
    count = _REGISTERS // _BAND
    cut = registers[:count * _BAND].astype(np.uint64).reshape(count, _BAND)
    keys = np.arange(count, dtype=np.uint64)
    for i in range(_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cut[:, i] + np.uint64(1))
    return keys.view(np.int64)


def _set_rows(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, same, bands = [], [], []
            for text in text_bytes(batch["text"]):
                hashes = shingle_set(text, shingle_words)
                counts.append(len(hashes))
                same.append(hashlib.blake2b(hashes, digest_size=16).digest())
                bands.append(_bands(sketch(hashes)) if len(hashes) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            flat = np.concatenate(bands) if bands else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(same, pa.binary()),
                 pa.ListArray.from_arrays(ends, flat)], ["id", "n_shingles", "same", "bands"])
    return rows


def _member_rows(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in text_bytes(batch["text"])]
            full = pa.array([len(x) > 0 for x in sets], pa.bool_())
            sets = [x for x in sets if len(x)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].filter(full), batch["family"].filter(full),
                 pa.array([sketch(x).tobytes() for x in sets], pa.binary()),
                 pa.array([x.tobytes() for x in sets], pa.binary())], ["id", "family", "sketch", "shingles"])
    return rows


def _head_rows(min_percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            columns = ("sketch", "shingles", "head_sketch", "head_shingles")
            for mine, own, theirs, other in zip(*(batch[c].to_pylist() for c in columns)):
                a, b = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                guess = estimate(np.frombuffer(mine, np.uint16)[None, :], np.frombuffer(theirs, np.uint16),
                                 register_masses([len(a)]), register_masses(len(b)))[0]
                both = len(np.intersect1d(a, b, assume_unique=True)) if guess >= min_percent / 100 - _MARGIN else 0
                near.append(100 * both >= min_percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["family"], pa.array(near, pa.bool_())],
                                             ["id", "family", "near"])
    return rows


def _block_links(min_percent: int):
    def links(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        registers = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(len(ids), -1)
        members = np.flatnonzero(~asks)
        a, b = [], []
        if len(members):
            sizes = np.array([len(sets[i]) for i in members])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            known, flat = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
            # Rows known to be connected share a number, as all that are linked to the head do.
            numbers = {x: k for k, x in enumerate(dict.fromkeys(ids))}
            group = np.where(table["apart"].to_numpy(), [numbers[x] for x in ids], -1)
            known_registers, masses = registers[members], register_masses(sizes)
            for i in np.flatnonzero(asks):
                guess = estimate(known_registers, registers[i], masses, register_masses(len(sets[i])))
                # A link between connected rows connects nothing more.
                if not ((guess >= min_percent / 100 - _MARGIN) & (group[members] != group[i])).any():
                    continue
                mark = np.zeros(len(known), np.int64)
                at = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
                mark[at[known[at] == sets[i]]] = 1
                both = np.add.reduceat(mark[flat], starts)
                for j in members[100 * both >= min_percent * (sizes + len(sets[i]) - both)]:
                    if group[i] != group[j]:
                        group[group == group[j]] = group[i]
                        a.append(ids[i])
                        b.append(ids[j])
        kind = table.schema.field("id").type
        return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})
    return links
