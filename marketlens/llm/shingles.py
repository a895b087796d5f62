"""Word shingles as 64-bit hashes, computed on arrays inside tasks.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text's shingles are its distinct runs of five words; a shorter text has
its whole sequence of words as one.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

from .perfect_hash import mix

SHINGLE_WORDS = 5
_WEIGHTS = mix(np.arange(SHINGLE_WORDS), 7) | np.uint64(1)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    # Hashing a word again is quicker than finding it in a table of all words.
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)


def text_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; a null text has none."""
    return (text or b"").lower().split()


def shingle_set(text: bytes | None) -> np.ndarray:
    """The hashes of a text's distinct shingles, ascending; empty without words."""
    words = hash_words(text_words(text))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs += words[i:i + len(runs)] * _WEIGHTS[i]
    return np.unique(mix(runs, width))
