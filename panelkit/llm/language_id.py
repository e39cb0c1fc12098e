"""Identify languages by known words, backing off to character n-grams for the others."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.text import with_other_columns
from panelkit.operators.joins import materialized

MAX_WORDS = 200_000
MAX_GRAMS = 200_000
LONGEST_GRAM = 5
# How far a token can set a language back, in log frequency. In a text of several languages
# the one with most words wins, and not the one with the most telling words.
MOST_EVIDENCE = 3.0
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
# Counts and scores kept by a worker before they are sent on or dropped.
_HELD = 300_000


class LanguageModel(NamedTuple):
    """Log frequencies per language of words and of n-grams, a row of ``scores`` each."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       max_words: int = MAX_WORDS, max_grams: int = MAX_GRAMS) -> LanguageModel:
    """Count the words of all labelled texts and keep each language's most frequent ones.

    Every document with a text and a language counts. Tasks add up their words before
    they send them on, and n-grams (1 to 5 characters, with word ends marked) are
    counted from the word counts, not from the texts. ``max_words`` and ``max_grams`` bound
    the model, shared out evenly among the languages; words beyond them are still
    judged by their n-grams. Where not all tokens of one frequency fit, none of them is kept.
    Without any labelled text the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counted = "lang string, token string, n long"
    words = materialized(
        labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .mapInArrow(_count_words, counted).groupBy("lang", "token").agg(F.sum("n").alias("n")), "word_counts")
    totals = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    grams = materialized(words.mapInArrow(_count_grams, counted).groupBy("lang", "token").agg(F.sum("n").alias("n")),
                         "gram_counts")
    known, rows = [], []
    for counts, most in ((words, max_words), (grams, max_grams)):
        best = _most_frequent(counts, max(1, most // len(languages)))
        table: dict[str, np.ndarray] = {}
        for r in best.select("lang", "token", "n").collect():
            table.setdefault(r.token, np.zeros(len(languages)))[languages.index(r.lang)] = r.n
        size = np.array([totals[x] for x in languages], float)
        known.append({token: len(rows) + i for i, token in enumerate(table)})
        for n in table.values():
            scores = np.log((n + 0.5) / (size + 1))
            rows.append(np.maximum(scores - scores.max(), -MOST_EVIDENCE))
    return LanguageModel(languages, *known, np.array(rows))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent tokens of each language, at most ``most``, with equal frequencies kept or left together.

    Only the number of tokens per frequency is sorted, so no task gathers a language's tokens.
    """
    downwards = Window.partitionBy("lang").orderBy(F.desc("n"))
    least = (counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("tokens"))
             .withColumn("so_far", F.sum("tokens").over(downwards)).where(F.col("so_far") <= most)
             .groupBy("lang").agg(F.min("n").alias("least")))
    return counts.join(F.broadcast(least), "lang").where("n >= least").select("lang", "token", "n")


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    A known word adds its log frequency in each language. For any other word, the
    longest n-grams that the model knows decide, on average. The language with the
    largest sum wins, the first in order if several do.

    Returns ``row`` (a struct of all input columns but the text), ``lang_pred`` and ``score`` (the
    prediction's share of the likelihood, 0 to 1), one row per input row. A text that is
    null or has no letters gets ``und`` and 0.
    """
    texts = with_other_columns(docs, text_col)
    return texts.mapInArrow(_predict(model), T.StructType([
        texts.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def words_of(text: str | None) -> list[str]:
    words = _WORD.findall(text.lower()) if text else []
    # The pattern also takes number signs such as superscripts.
    return words if any(c.isalpha() for w in words for c in w) else []


def grams_of(word: str, length: int) -> list[str]:
    marked = f" {word} " if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _sent(counts: Counter) -> pa.RecordBatch:
    langs, tokens = zip(*counts) if counts else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(tokens, pa.string()),
                                       pa.array(list(counts.values()), pa.int64())], ["lang", "token", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_language: dict[str, Counter] = {}

    def send() -> Iterator[pa.RecordBatch]:
        for lang, counts in by_language.items():
            yield _sent(Counter({(lang, w): n for w, n in counts.items()}))
        by_language.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            by_language.setdefault(lang, Counter()).update(words_of(text))
        if sum(map(len, by_language.values())) > _HELD:
            yield from send()
    yield from send()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "token", "n"))):
            for length in range(1, LONGEST_GRAM + 1):
                for gram in grams_of(word, length):
                    counts[lang, gram] += n
        if len(counts) > _HELD:
            yield _sent(counts)
            counts.clear()
    yield _sent(counts)


def _predict(model: LanguageModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other: dict[str, np.ndarray] = {}
        none = np.zeros(len(model.languages))

        def backoff(word: str) -> np.ndarray:
            for length in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
                known = [model.grams[g] for g in grams_of(word, length) if g in model.grams]
                if known:
                    return model.scores[known].mean(axis=0)
            return none

        for batch in batches:
            langs, shares = [], []
            for text in batch["text"].to_pylist():
                words = words_of(text)
                if not words or not model.languages:
                    langs.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                places = list(map(model.words.get, words))
                total = model.scores[[p for p in places if p is not None]].sum(axis=0)
                for word, place in zip(words, places):
                    if place is None:
                        if word not in other:
                            if len(other) > _HELD:
                                other.clear()
                            other[word] = backoff(word)
                        total = total + other[word]
                best = int(total.argmax())
                langs.append(model.languages[best])
                shares.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(langs, pa.string()), pa.array(shares, pa.float64())],
                                             ["row", "lang_pred", "score"])
    return rows
