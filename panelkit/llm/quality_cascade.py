"""Reject poor documents with rules that run in the order of rejections per cost."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_WINDOW = 8
SAMPLE_FRACTION = 0.05
SAMPLE_ROWS = 1000
_BLANKS = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """A named test of a text: ``rejects(text, words)`` is true for documents to drop."""

    name: str
    rejects: Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII blanks."""
    return F.array_remove(F.split(text, _BLANKS), "")


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    """How many of the characters ``# * $ % & | < >`` the text holds."""
    return F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines_with_words(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words in runs of ``window`` words that the text holds more than once, first ones included.

    Runs are compared by hash. Only a text with equal runs has them sorted to find
    where they lie, so the cost stays near-linear in the length of the text.
    """
    def places(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda p: F.filter(p, lambda x, i: (
            (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])).eqNullSafe(True)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        # A run reaches to the next repeated run or over its own words.
        return F.aggregate(F.transform(starts, lambda s, i: F.least(
            F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window)))), F.lit(0), lambda a, x: a + x)

    def count(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(w, i, F.lit(window))))
        found = let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(places(h), covered))
                    .otherwise(0))
        return F.when(F.size(w) > window, found).otherwise(0)

    return let(words, count).cast("long")


# The thresholds leave ordinary prose alone: it has few symbols, capitals and repeated lines.
BASE_RULES = (
    Rule("few_words", lambda text, words: F.size(words) < 20),
    Rule("repeated_words", lambda text, words: 100 * repeated_words(words) > 30 * F.size(words)),
)
STYLE_RULES = (
    Rule("symbols", lambda text, words: 10 * symbols(text) > F.size(words)),
    Rule("capitals", lambda text, words:
         2 * F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > word_chars(words)),
    Rule("duplicate_lines", lambda text, words:
         2 * duplicate_lines(text) > F.size(F.split(text, "\n"))),
    Rule("stuttering", lambda text, words:
         5 * F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))) > F.size(words)),
    Rule("no_letters", lambda text, words:
         5 * F.size(F.filter(words, lambda w: ~w.rlike(r"\p{L}"))) > 2 * F.size(words)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text",
                sample_fraction: float = SAMPLE_FRACTION, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, measured one by one on a sample of the documents.

    The sample only decides the order, never the verdict: a document is dropped if any rule rejects it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sample = docs.sample(fraction=sample_fraction, seed=1).select(text.alias("text"))

    def run(rejects: Column) -> tuple[float, int]:
        start = time.perf_counter()
        verdicts = sample.select(rejects.alias("rejects")).limit(sample_rows).collect()
        return time.perf_counter() - start, sum(bool(r.rejects) for r in verdicts)

    run(F.col("text") == "")  # the first run also pays for planning and file listing
    reading, _ = run(F.col("text") == "")

    def worth(rule: Rule) -> float:
        seconds, rejected = run(let(words_of(F.col("text")), lambda w: rule.rejects(F.col("text"), w)))
        return rejected / max(seconds - reading, 0.001)

    return sorted(rules, key=worth, reverse=True)


def first_rejection(text: Column, words: Column, rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects, else null. Later rules aren't computed."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text, words), F.lit(rule.name)).otherwise(verdict)
    return verdict


def quality_verdicts(docs: DataFrame, text_col: str = "text",
                     rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """Run the rules over every document as a short-circuit cascade.

    Returns ``row`` (a struct of all input columns, so no name can clash) and
    ``rejected_by``: the first rule in cascade order that rejects the document, null for
    documents to keep. Rows stay where they are read; repeated rows get equal verdicts.
    Null and empty texts have no words and fail the rule on few words.
    """
    ordered = order_rules(docs, rules, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row", let(words_of(F.col("text")), lambda w: first_rejection(F.col("text"), w, ordered)).alias("rejected_by"))
