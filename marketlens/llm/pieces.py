"""Token ids of whole texts, put together from pieces that don't affect each other.

The tokenizers used here never join a visible character and a following blank
into one token, so a text can be cut before every blank that follows a visible
character, and the ids of the pieces concatenate to the ids of the text. Most
pieces are common words; each worker keeps the ids of those it has seen. A new
piece is often a known word before another mark, which no token spans either.
So new words are encoded in one text, with a mark after each to tell them apart.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Blanks outside [ \t-\r] aren't white space to every library, so no cut is made at them.
_PIECE = re.compile(r"\s*\S++(?:(?![ \t-\r])\s+\S*+)*|\s+")
# Any white space besides spaces and line breaks, and the mark that str.split cuts at.
_RARE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"] + ["\x00"]
# A word, maybe the marks that end it and the first word of the next line. Apostrophes and the
# characters of special tokens (<|...|>) can belong to one token with letters, so they aren't among the marks.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_WORD = re.compile(rf"([ \n]?{_LETTERS})(?:([.,;:!?*$%&#]+)(?:(\n)({_LETTERS}))?)?")
_MARK = "#"

#: Pieces whose ids a worker keeps (about 200 bytes each); beyond that it forgets those not seen for long.
KEPT_PIECES = 1_200_000


def pieces(text: str) -> list[str]:
    """Cut ``text`` before white space that follows a visible character."""
    if "  " in text or "\n " in text or any(c in text for c in _RARE):
        return _PIECE.findall(text)
    return text.replace(" ", "\x00 ").split("\x00")


class PieceEncoder:
    """Encodes texts as a tokenizer does, without special tokens around them."""

    def __init__(self, tokenizer_json: str, kept: int = KEPT_PIECES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._kept = kept
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._mark, = self._tokenizer.encode(_MARK, add_special_tokens=False).ids

    def id_dtype(self, *more: int) -> str:
        """The smallest numpy type that holds every id of the vocabulary, and ``more``."""
        return "<u2" if max(self._tokenizer.get_vocab_size() - 1, *more) < 1 << 16 else "<u4"

    def token_counts(self, parts: list[str]) -> list[int]:
        """How many tokens each piece has."""
        return [len(found.ids) for found in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _recall(self, parts: set[str]) -> set[str]:
        """Take over what the older half of the table has of ``parts``; returns those that neither half has."""
        parts = parts.difference(self._ids)
        known = self._older.keys() & parts
        self._ids.update(zip(known, map(self._older.__getitem__, known)))
        return parts - known

    def _learn(self, parts: set[str]) -> None:
        if len(self._ids) > self._kept // 2:
            self._older, self._ids = self._ids, {}
        words, others, split = set(), set(), {}
        for piece in self._recall(parts):
            if match := _WORD.fullmatch(piece):
                word, marks, line_break, next_word = match.groups()
                words.add(word)
                if next_word:
                    words.add(next_word)
                    others.update((marks, line_break))
                    split[piece] = word, marks, line_break, next_word
                elif marks:
                    others.add(marks)
                    split[piece] = word, marks
            else:
                others.add(piece)
        if words := list(self._recall(words)):
            found, = self._tokenizer.encode_batch_fast([_MARK.join(words) + _MARK], add_special_tokens=False)
            ids, start = np.array(found.ids, "<u4"), 0
            for word, end in zip(words, np.flatnonzero(ids == self._mark).tolist(), strict=True):
                self._ids[word] = ids[start:end].tobytes()
                start = end + 1
        others = list(self._recall(others))
        for piece, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._ids[piece] = array("I", found.ids).tobytes()
        for piece, parts in split.items():
            self._ids[piece] = b"".join(map(self._ids.__getitem__, parts))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = pieces(text)
        found = list(map(self._ids.get, parts))
        if None in found:
            new = [i for i, ids in enumerate(found) if ids is None]
            self._learn({parts[i] for i in new})
            for i in new:
                found[i] = self._ids[parts[i]]
        return b"".join(found)


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for each tokenizer and worker, so that later tasks find its pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    return PieceEncoder(tokenizer_json)


def tokenizer_path(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """Send a tokenizer file (a few MB, whatever the corpus) from the driver to all executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
