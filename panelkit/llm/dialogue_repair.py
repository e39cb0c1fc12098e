"""Mend damaged dialogues with the cheapest edits that restore the order of speakers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.joins import materialized
from panelkit.operators.ordering import global_position

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 256
_BLANKS = " \t\n\x0b\f\r"
# What may follow: a system turn at most at the start, then user and assistant in turns.
# State 0 is the start, 1 follows a system turn, 2 a user turn and 3 an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_LAWFUL = {"su", "ua", "au"}
_EDITS = 10_000


def repair_dialogues(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of each dialogue and the cheapest edits that make it a sound one.

    A sound dialogue is empty, or has an optional system turn and then pairs of a user
    and an assistant turn; only the first letters of the roles count (s, u, a). Turns are
    taken by number, missing numbers first, ties by role and text. A turn's first fault
    counts: ``blank`` (nothing but ASCII blanks), ``duplicate`` (role and text of an earlier
    turn) or ``truncated`` (doesn't end in one of ``.!?``).

    The edits are K (keep, free), R (relabel as user or assistant, 3), D (delete, 4; blank and
    duplicate turns must go) and I (insert an empty user or assistant turn, 3). A truncated
    turn that stays costs 3 more. Of the cheapest repairs, the one whose edits come first
    in the alphabet is taken.

    Returns two tables. The first has a row per dialogue: the dialogue's column, ``gaps``
    (turn numbers missing between the first and the last), the counts ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbours out of order), ``cost`` and ``audit`` (the edits
    in order). The second has a row per turn of the repaired dialogues: the dialogue's column,
    ``place`` (from 0), ``edit``, ``role`` and ``text``. Null roles and texts count as one space. Rows
    without a dialogue's id form one dialogue. An empty table gives two empty tables.

    A dialogue is solved in blocks of at most 256 turns, each for every state it can start
    in, and the blocks' solutions are joined in pairs. So a long dialogue is spread over
    tasks; one task only sees its edits, a few bytes a turn.
    """
    text = F.coalesce(text_col, F.lit(" "))
    role = F.coalesce(role_col, F.lit(" "))
    end = F.rtrim(text, F.lit(_BLANKS))
    fault = F.when(end == "", "b").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "t").otherwise("-")
    initial = F.substring(role, 1, 1)
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
                        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault"),
                        F.unhex(F.sha2(F.concat(role, F.lit("\0"), text), 256)).alias("same"))
    placed = materialized(global_position(rows, [F.asc_nulls_first("conv"), F.asc_nulls_first("turn"), "role", "text"]), "turns")
    marks = placed.select("conv", "turn", "position", "initial", "fault", "same")
    first = marks.groupBy("conv", "same").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    step = F.concat("initial", F.when(F.isnull("first") & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    blocks = (marks.join(first, "position", "left")
              .groupBy("conv", F.floor(F.col("position") / BLOCK).alias("block"))
              .agg(F.min("position").alias("position"), F.min("turn").cast("long").alias("low"),
                   F.max("turn").cast("long").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
                   F.sort_array(F.collect_list(F.struct("position", step.alias("step")))).alias("steps"))
              .withColumn("steps", F.array_join("steps.step", "")))
    # A block's solutions for all starts: (from, to, cost, edits).
    solved = blocks.mapInArrow(_solve_blocks, T.StructType([*blocks.schema.fields, T.StructField("ways", T.ArrayType(
        T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                      T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])))]))
    kind = placed.schema["conv"].dataType
    long = lambda *names: [T.StructField(name, T.LongType()) for name in names]
    parts = F.sort_array(F.collect_list(F.struct("position", "low", "high", "turns", "steps", "ways"))).alias("parts")
    dialogues = materialized(solved.groupBy("conv").agg(parts).mapInArrow(_join_blocks, T.StructType(
        [T.StructField("conv", kind), *long("position", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"),
         T.StructField("audit", T.StringType())])), "dialogues")
    edits = dialogues.select("conv", "position", "audit").mapInArrow(_edits, T.StructType(
        [T.StructField("conv", kind), *long("position", "place"), T.StructField("edit", T.StringType()),
         T.StructField("new_role", T.StringType())]))
    repaired = edits.join(placed.select("position", "role", "text"), "position", "left").select(
        F.col("conv").alias(conv_col), "place", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return dialogues.drop("position").withColumnRenamed("conv", conv_col), repaired


def dialogue_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired dialogue's lines, ``role:text``, joined by newlines.

    The lines of a dialogue pass through one task in order, one after another, so memory
    doesn't grow with it.
    """
    lines = repaired.select(F.col(conv_col).alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
    return ordered.mapInArrow(_digests, T.StructType(
        [T.StructField("conv", repaired.schema[conv_col].dataType), T.StructField("sha256", T.StringType())])
    ).withColumnRenamed("conv", conv_col)


@lru_cache(maxsize=50_000)
def lightest_repairs(steps: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and edits of the best repair of some turns, for each state before and after them.

    ``steps`` has two letters a turn: its role's and its fault's. An item says that the first
    i turns are repaired and the dialogue is in a state; each edit derives an item from
    another. Derivations are popped from an agenda by cost, then edits. An edit never makes
    either smaller, so the first derivation of an item popped is its best.
    """
    n, best = len(steps) // 2, {}
    for start in range(4):
        agenda, done = [(0, "", 0, start)], set()
        while agenda:
            cost, audit, i, state = heappop(agenda)
            if (i, state) in done:
                continue
            done.add((i, state))
            if i == n:
                best[start, state] = cost, audit
            for role in "ua":
                if (state, role) in _NEXT:
                    heappush(agenda, (cost + INSERT, audit + "I", i, _NEXT[state, role]))
            if i == n:
                continue
            initial, fault = steps[2 * i:2 * i + 2]
            heappush(agenda, (cost + DELETE, audit + "D", i + 1, state))
            if fault in "bd":
                continue
            cost += TRUNCATED * (fault == "t")
            if (state, initial) in _NEXT:
                heappush(agenda, (cost, audit + "K", i + 1, _NEXT[state, initial]))
            for role in "ua":
                if (state, role) in _NEXT:
                    heappush(agenda, (cost + RELABEL, audit + "R", i + 1, _NEXT[state, role]))
    return best


def joined_repairs(blocks: list[dict]) -> dict[tuple[int, int], tuple[int, str]]:
    """The best repairs of blocks in a row, from those of each block: neighbours are joined until one is left."""
    while len(blocks) > 1:
        pairs = []
        for left, right in zip(blocks[::2], blocks[1::2]):
            joined = {}
            for (start, middle), (cost, audit) in left.items():
                for end in range(4):
                    if (middle, end) in right:
                        more, rest = right[middle, end]
                        way = cost + more, audit + rest
                        joined[start, end] = min(joined.get((start, end), way), way)
            pairs.append(joined)
        blocks = pairs + blocks[len(pairs) * 2:]
    return blocks[0]


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        ways = [[{"start": a, "end": b, "cost": cost, "audit": audit}
                 for (a, b), (cost, audit) in lightest_repairs(steps).items()] for steps in batch["steps"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, kind)], [*batch.schema.names, "ways"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv", "position", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    for batch in batches:
        rows = []
        for parts in batch["parts"].to_pylist():
            steps = "".join(p["steps"] for p in parts)
            numbered = [p for p in parts if p["turns"]]
            # A turn number can lie on both sides of a cut.
            distinct = sum(p["turns"] for p in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
            gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0
            ways = joined_repairs([{(w["start"], w["end"]): (w["cost"], w["audit"]) for w in p["ways"]} for p in parts])
            cost, audit = min(ways[0, end] for end in (0, 3) if (0, end) in ways)
            initials, faults = steps[::2], steps[1::2]
            rows.append((parts[0]["position"], gaps, *(faults.count(f) for f in "bdt"),
                         sum(a + b not in _LAWFUL for a, b in zip(initials, initials[1:])), cost, audit))
        columns = zip(*rows) if rows else [()] * 8
        yield pa.RecordBatch.from_arrays(
            [batch["conv"], *(pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names[1:], columns))], names)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per turn that stays or is inserted; ``position`` is that of the turn, negative for an inserted one."""
    def rows(at: list[int], found: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([batch["conv"].take(pa.array(at, pa.int32())),
                                           *(pa.array(c, k) for c, k in zip(zip(*found), kinds))],
                                          ["conv", "position", "place", "edit", "new_role"])

    for batch in batches:
        at, found = [], []
        for row, (position, audit) in enumerate(zip(batch["position"].to_pylist(), batch["audit"].to_pylist())):
            place = 0
            # Behind the system turn, which makes the number odd, users and assistants take turns.
            offset = (len(audit) - audit.count("D")) % 2
            for edit in audit:
                if edit != "D":
                    role = None if edit == "K" else "assistant" if (place - offset) % 2 else "user"
                    at.append(row)
                    found.append((-position - place if edit == "I" else position, place, edit, role))
                    place += 1
                position += edit != "I"
                if len(found) >= _EDITS:
                    yield rows(at, found, batch)
                    at, found = [], []
        if found:
            yield rows(at, found, batch)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(conv, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([conv, pa.array(digest, pa.string())], ["conv", "sha256"])

    last, digest = None, None
    for batch in batches:
        ends, done = [], []
        names, lines = batch["conv"], batch["line"].cast(pa.binary()).to_pylist()
        for i, (name, line) in enumerate(zip(names.to_pylist(), lines)):
            if digest is not None and last[0].as_py() == name:
                digest.update(b"\n")
            else:
                if digest is not None:
                    ends.append(last)
                    done.append(digest.hexdigest())
                digest = hashlib.sha256()
                last = names.slice(i, 1)
            digest.update(line)
        if done:
            yield row(pa.concat_arrays(ends), done)
    if digest is not None:
        yield row(last, [digest.hexdigest()])
