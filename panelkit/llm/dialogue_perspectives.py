"""Render a dialogue of several speakers once from each speaker's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.joins import bounded_broadcast
from panelkit.operators.ordering import global_position

MAX_TURNS = 64
_NO_NAME = "unknown"


def render_perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", system: str = "system", max_turns: int = MAX_TURNS) -> DataFrame:
    """For every participant, the dialogue with that speaker as the assistant.

    All others are users who carry their names; turns of ``system`` stay instructions and
    are no participant. A turn reads ``<|assistant|>``, ``<|system|>`` or ``<|user:NAME|>``, a newline,
    the text, ``<|end|>`` and a newline. The mask marks what a model should learn to write: the
    assistant's texts with their end marks.

    Turns are ordered by ``turn_col`` (nulls first), then speaker and text. A long dialogue is
    rendered in parts of ``max_turns`` turns, so no row or task holds an unbounded one; every
    participant gets all parts. A later part opens with what its turns build on: each
    instruction given in earlier parts, once, and the last other turn of the part before.
    These repeated turns take the first ``repeated`` characters of the text and are not learned again,
    so the texts behind them, joined in order of ``part``, are the whole dialogue. Positions come
    from a global sort, which splits even a dialogue that holds most rows.

    Returns ``id_col``, ``part``, ``perspective``, ``n_turns`` (without repeated ones), ``text``, ``learned``
    (character ranges of the text, end exclusive) and ``repeated``. A null text is an empty turn. A turn
    without a speaker is a user named ``unknown`` and no participant. Repeated rows are repeated turns;
    null ids form one dialogue.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(speaker_col).alias("speaker"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    placed = global_position(rows, ["id", "turn", "speaker", "text"])
    # A dialogue's first position names it from here on, as its id can be null.
    spans = (placed.groupBy("id").agg(F.min("position").alias("first"), F.max("position").alias("end"))
             .withColumnRenamed("id", "of"))
    part = lambda position: F.floor((F.col(position) - F.col("first")) / max_turns)
    within = lambda spans: (placed.join(spans, placed["id"].eqNullSafe(spans["of"]))
                            .select("id", "first", part("position").alias("part"), part("end").alias("last"),
                                    "position", "speaker", "text"))
    dialogues = within(spans)
    parts = (dialogues.select("first", "part", "position", "speaker", "text", F.lit(False).alias("again"))
             .union(_repeated(within(bounded_broadcast(spans.where(F.col("end") - F.col("first") >= max_turns))), system))
             .groupBy("first", "part")
             .agg(F.sort_array(F.collect_list(F.struct("position", "speaker", "text", "again"))).alias("turns")))
    speakers = dialogues.where(F.col("speaker") != system).select("id", "first", "last", "speaker").distinct()
    sides = speakers.select("id", "first", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"),
                            F.col("speaker").alias("perspective"))
    written = lambda again: F.transform(F.filter("turns", lambda t: t["again"] == again), lambda t: _rendered(t, system))
    joined = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "")
    sides = (parts.join(sides, ["first", "part"])
             .select("id", "part", "perspective", joined(written(True)).alias("opening"), written(False).alias("turns")))
    end = lambda i: F.aggregate(F.slice("turns", F.lit(1), i + 1), F.length("opening"),
                                lambda n, t: n + F.length(t["head"]) + F.length(t["body"]) + 1)
    learned = F.filter(F.transform("turns", lambda t, i: F.struct(
        (end(i) - 1 - F.length(t["body"])).alias("start"), (end(i) - 1).alias("end"), t["learned"].alias("learned"))),
        lambda x: x["learned"])
    return sides.select(
        F.col("id").alias(id_col), "part", "perspective", F.size("turns").alias("n_turns"),
        F.concat("opening", joined(F.col("turns"))).alias("text"),
        F.transform(learned, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias("learned"),
        F.length("opening").alias("repeated"))


def _repeated(turns: DataFrame, system: str) -> DataFrame:
    """The turns of earlier parts that open the later ones."""
    earlier, instruction = turns.where("part < last"), F.col("speaker").eqNullSafe(system)
    given = (earlier.where(instruction).groupBy("first", "last", "speaker", "text")
             .agg(F.min("position").alias("position"), F.min("part").alias("part"))
             .select("first", F.explode(F.sequence(F.col("part") + 1, "last")).alias("part"), "position", "speaker", "text"))
    answered = (earlier.where(~instruction).groupBy("first", "part")
                .agg(F.max(F.struct("position", "speaker", "text")).alias("turn"))
                .select("first", F.col("part") + 1, "turn.*"))
    return given.union(answered).withColumn("again", F.lit(True))


def _rendered(turn: Column, system: str) -> Column:
    mine = turn["speaker"].eqNullSafe(F.col("perspective"))
    head = (F.when(mine, "<|assistant|>\n").when(turn["speaker"] == system, f"<|{system}|>\n")
            .otherwise(F.concat(F.lit("<|user:"), F.coalesce(turn["speaker"], F.lit(_NO_NAME)), F.lit("|>\n"))))
    return F.struct(head.alias("head"), F.concat(turn["text"], F.lit("<|end|>")).alias("body"), mine.alias("learned"))
