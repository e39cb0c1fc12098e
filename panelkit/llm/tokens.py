"""Token ids of whole texts with a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space other than space and newline, and control characters on which Python and
# the tokenizers disagree.
_ODD = re.compile(r"[^\S \n]")
_WHOLE = "\x1f"
_GAPS = ("  ", "\n\n", " \n", "\n ")
# Punctuation that the tokenizers split from the word before it.
_MARKS = ".,;:!?"
# Different words in each of a worker's two generations, about 250 bytes each.
KNOWN_WORDS = 250_000
# Characters encoded at a time, which bounds the lists of pieces.
_CHUNK = 4_000_000
# New words encoded as one text.
_JOINED = 200


class Encoder:
    """Encodes texts word by word and remembers the ids of frequent words.

    ``definition`` is the content of a tokenizer file of the ``tokenizers`` library
    (its JSON text), so workers need no file of their own. The library's byte-level
    and word-end BPE files never merge across the start of a word, so the words'
    ids in a row are the ids of the text. A text with runs of white space or odd
    separators is encoded as a whole. Special tokens are not added. Their names in a
    text are ordinary text, or with ``special_names`` their ids, as by the library's default.
    """

    def __init__(self, definition: str, special_names: bool = False, known_words: int = KNOWN_WORDS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = not special_names
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._apart = (*_GAPS, *(x.content for x in added if special_names))
        self._most = known_words
        # Some vocabularies know neither capitals nor what kind of blank precedes a word.
        plain, other = (self._tokenizer.encode(t, add_special_tokens=False).ids for t in (" ab \u00e0", "\nAb\n\u00c0"))
        self._folds = plain == other
        self._known: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        self._words = _Words(self._tokenizer)
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= _CHUNK):
                size += len(texts[end])
                end += 1
            yield from self._encode(texts[start:end])
            start = end

    def _encode(self, texts: list[str]) -> list[bytes]:
        whole = {i: t for i, t in enumerate(texts) if _ODD.search(t) or any(x in t for x in self._apart)}
        # A newline starts a piece; the first piece is marked, as no space precedes it.
        marked = pa.array([_WHOLE if i in whole else _WHOLE + t.replace("\n", " \n") for i, t in enumerate(texts)],
                          pa.large_string())
        pieces = pc.split_pattern(marked, " ")
        found = pieces.values.dictionary_encode()
        codes = self._ids(found.dictionary.to_pylist())
        sizes = np.array([len(x) for x in codes]) // 4
        at = found.indices.to_numpy()
        # Each piece's ids are copied from where they lie in the ids of all different pieces.
        ends = np.cumsum(sizes[at])
        shift = (np.cumsum(sizes) - sizes)[at] - (ends - sizes[at])
        ids = np.frombuffer(b"".join(codes), np.uint32)[np.repeat(shift, sizes[at]) + np.arange(ends[-1])]
        ends = np.concatenate([[0], ends])[pieces.offsets.to_numpy()].tolist()
        return [self._words.apart([whole[i]])[0] if i in whole else ids[a:b].tobytes()
                for i, (a, b) in enumerate(zip(ends, ends[1:]))]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of different pieces. When full, words not seen since the last time are dropped."""
        if len(self._known) > self._most:
            self._old, self._known = self._known, {}
        # The tokenizers split marks from the word before them, so words are kept without.
        words = [x if x.isalpha() else _word(x) for x in pieces]
        marks = [x[len(w):] for x, w in zip(pieces, words)]
        if self._folds:
            words = [_folded(w) for w in words]
        known, old, new = self._known, self._old, []
        for word in dict.fromkeys(words):
            if word not in known:
                ids = old.get(word)
                if ids is None:
                    new.append(word)
                else:
                    known[word] = ids
        known.update(zip(new, self._words.encode([_with_blank(x) for x in new])))
        tails = dict.fromkeys(marks)
        tails = dict(zip(tails, self._words.apart(list(tails))))
        return [known[w] + tails[m] if m else known[w] for w, m in zip(words, marks)]


def _with_blank(piece: str) -> str:
    return piece[1:] if piece[:1] == _WHOLE else piece if piece[:1] == "\n" else " " + piece


def _folded(piece: str) -> str:
    """The piece without a leading mark and in lower case, unless letters need care."""
    lower = piece.lstrip("\n" + _WHOLE).lower()
    return lower if lower.isascii() or "\u03a3" not in piece and "\u0130" not in piece else piece


def _word(piece: str) -> str:
    """The piece without marks at its end, if a plain word is left."""
    word = piece.rstrip(_MARKS)
    return word if word.isalpha() or word[:1] in ("\n", _WHOLE) and word[1:].isalpha() else piece


class _Words:
    """Ids of many short texts. Plain words are encoded joined, which takes half the time.

    Each id sequence is cut where a word starts (byte-level vocabularies mark the blank
    before it) or ends (the others mark the word's end). If the cuts don't give one part
    a word, those words are encoded one by one.
    """

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._starts = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, i in tokenizer.get_vocab().items():
            self._starts[i] = token[0] in "\u0120\u010a"  # how byte-level vocabularies write a space and a newline
            self._ends[i] = token.endswith("</w>")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids; a text is a blank and a word, or anything else."""
        ids = [b""] * len(texts)
        groups = {" ": [], "\n": [], "": []}
        for i, text in enumerate(texts):
            groups[text[0] if text[:1] in (" ", "\n") and text[1:].isalpha() else ""].append(i)
        for blank, group in groups.items():
            # Encodings are many times larger than their ids, so only a few are held at a time.
            for at in range(0, len(group), _JOINED):
                some = group[at:at + _JOINED]
                for i, x in zip(some, (self._joined if blank else self.apart)([texts[i] for i in some])):
                    ids[i] = x
        return ids

    def apart(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, encoded one by one."""
        return [array("I", x.ids).tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> list[bytes]:
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self._ends[ids]) + 1
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else np.flatnonzero(self._starts[ids])
        if len(starts) != len(words):
            return self.apart(words)
        data, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


_encoders: dict[tuple, Encoder] = {}


def encoder(definition: str, special_names: bool = False, known_words: int = KNOWN_WORDS) -> Encoder:
    """The worker's encoder for a tokenizer definition; later tasks of the worker reuse it."""
    key = definition, special_names, known_words
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        _encoders.clear()
        _encoders[key] = Encoder(*key)
    return _encoders[key]
