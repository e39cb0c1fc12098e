"""Find stretches of text that repeat themselves over and over, and collapse them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelkit.llm.text import text_bytes, window_hashes, with_other_columns, word_hashes

MIN_WORDS = 24
MIN_PERIODS = 3


def collapse_periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS,
                           min_periods: int = MIN_PERIODS) -> DataFrame:
    """Find every run of a text and keep only its first period.

    Words are runs of anything but ASCII blanks. A run is a stretch of words with
    smallest period q (words q apart are equal) and at least ``min_words`` and
    ``min_periods`` x q words (3 or more periods), which no neighbouring word extends.

    Returns ``row`` (a struct of all input columns but the text, so no name can clash),
    ``text`` (the words that no run holds after its first period, joined by one space),
    ``n_words`` (before) and ``runs`` (``start`` from 0, ``length`` and ``period`` in words, sorted),
    one row per input row. Null and empty texts have no words.

    Each text is searched where it is read, without a shuffle. Memory grows with the
    longest stretch of one text in which passages recur, by about a kilobyte a word.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")
    docs = with_other_columns(docs, text_col)
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    return docs.mapInArrow(_collapsed(min_words, min_periods), T.StructType(
        [docs.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
         T.StructField("runs", T.ArrayType(run))]))


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, sorted.

    A run of m words with period q repeats its first m - q words, at least
    ``min_words`` x (1 - 1 / ``min_periods``). So only stretches covered by recurring
    windows of that length can hold runs, and most texts have none.
    """
    size = max(1, min_words - min_words // min_periods)
    if len(words) < max(min_words, size + 1):
        return []
    hashes = window_hashes(word_hashes(words), size)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return []
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    np.add.at(edges, np.flatnonzero(again), 1)
    np.add.at(edges, np.flatnonzero(again) + size, -1)
    bounds = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False)).tolist()
    return [(first + start, length, period) for first, end in zip(bounds[::2], bounds[1::2])
            for start, length, period in sorted(squares(words[first:end], min_words, min_periods))]


def squares(words: Sequence, min_words: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """Runs of ``words`` in the order of their ends, from a suffix automaton that grows word by word.

    The states on the path from a prefix to the root hold its suffixes, and each is
    coloured with the place where it last ended. A new word recolours the whole path. If
    the longest suffix of one colour has m words and ended p words ago, the last m + p
    words have period p; nothing shorter, as then the suffix would have ended later.

    The paths are kept as splay trees, one for each stretch of one colour, as in a
    link-cut tree: ``up`` leads to the parent in the tree or, from its top, to the state
    above the stretch. So a word costs logarithmic time on average.
    """
    # State 0 stands for none, state 1 is the root.
    size, link, step = [0, 0], [0, 0], [{}, {}]
    up, left, right, ended = [0, 0], [0, 0], [0, 0], [-1, -1]

    def splay(x: int) -> None:
        top = 0
        while True:
            p = up[x]
            if not p or left[p] != x and right[p] != x:
                break
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                top = g
                if (left[g] == p) == (left[p] == x):
                    turn(p, g)
                else:
                    turn(x, p)
                turn(x, up[x])
            else:
                top = p
                turn(x, p)
        if top:
            ended[x] = ended[top]

    def turn(x: int, p: int) -> None:
        """Swap ``x`` with its parent in the tree."""
        g = up[p]
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        if left[p] == x:
            below = left[p] = right[x]
            right[x] = p
        else:
            below = right[p] = left[x]
            left[x] = p
        if below:
            up[below] = p
        up[x], up[p] = g, x

    def new(length: int, steps: dict) -> int:
        for column, value in ((size, length), (step, steps), (link, 0), (up, 0), (left, 0), (right, 0), (ended, -1)):
            column.append(value)
        return len(size) - 1

    last, n = 1, len(words)
    for i, word in enumerate(words):
        state, p = new(i + 1, {}), last
        while p and word not in step[p]:
            step[p][word] = state
            p = link[p]
        if not p:
            above = 1
        else:
            above = step[p][word]
            if size[above] != size[p] + 1:
                longer, above = above, new(size[p] + 1, dict(step[above]))
                while p and step[p].get(word) == longer:
                    step[p][word] = above
                    p = link[p]
                link[above], link[longer] = link[longer], above
                # The new state ends where the longer one does: it joins its stretch, right above it.
                splay(longer)
                left[above] = left[longer]
                if left[above]:
                    up[left[above]] = above
                left[longer], up[above] = above, longer
        link[state] = up[state] = above
        last = below = state
        while above:
            splay(above)
            end = ended[above]
            length, period = size[above], i - end
            if (length >= (min_periods - 1) * period and length + period >= min_words
                    and (i + 1 == n or words[i + 1] != words[i + 1 - period])):
                yield i + 1 - length - period, length + period, period
            if right[above]:
                ended[right[above]] = end
            right[above] = below
            below, above = above, up[above]
        ended[below] = i
        splay(state)


def _collapsed(min_words: int, min_periods: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, ends, found = [], [], [0], []
            for text in text_bytes(batch["text"]):
                words = text.split()
                runs = find_runs(words, min_words, min_periods)
                counts.append(len(words))
                found += runs
                ends.append(len(found))
                if runs:
                    edges = np.zeros(len(words) + 1, np.int64)
                    start, length, period = np.array(runs).T
                    np.add.at(edges, start + period, 1)
                    np.add.at(edges, start + length, -1)
                    words = [w for w, over in zip(words, np.cumsum(edges).tolist()) if not over]
                texts.append(b" ".join(words))
            columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))]
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                            pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), runs],
                ["row", "text", "n_words", "runs"])
    return rows
