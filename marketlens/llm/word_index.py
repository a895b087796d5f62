"""An FM-index over a vocabulary, searched backwards with at most one error.

The text is all words, each ended by a delimiter. Its suffixes are sorted, each
up to its delimiter, ties by place. Suffixes that begin alike then have
neighbouring ranks, and a string is extended to the left by mapping the interval
of its ranks: the letters that stand before the suffixes tell where the longer
suffixes are. Bit sets with counts at every 64th rank answer how often a letter
stands before the suffixes up to any rank.
"""

from __future__ import annotations

import numpy as np

DELIMITER = "\x00"


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Places of all suffixes in ascending order, each taken up to its delimiter (code 0)."""
    places, delimiters = np.arange(len(codes)), np.flatnonzero(codes == 0)
    end = delimiters[np.searchsorted(delimiters, places)]
    rank, order, span, longest = codes, places, 1, int((end - places).max(initial=0)) + 1
    while True:
        beyond = places + span
        following = np.where(beyond <= end, rank[np.minimum(beyond, len(codes) - 1)] + 1, 0)
        key = rank * (following.max(initial=0) + 1) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        span *= 2
        if span >= longest:
            return order


class WordIndex:
    """Finds which of some distinct words end in a way, exactly or nearly."""

    def __init__(self, words: list[str]):
        codes = _codes(DELIMITER.join(words) + DELIMITER)
        self._alphabet, codes = np.unique(codes, return_inverse=True)
        order = suffix_order(codes)
        before = codes[order - 1]
        # One more letter than there are stands for all others and occurs nowhere.
        n_letters = len(self._alphabet) + 1
        padded = np.append(before, np.full(64 - len(before) % 64, -1)).reshape(-1, 64)
        self._bits = np.stack([np.packbits(padded == letter, axis=1, bitorder="little").view("<u8")[:, 0]
                               for letter in range(n_letters)], axis=1)
        self._counts = np.zeros(self._bits.shape, np.int64)
        np.cumsum(np.bitwise_count(self._bits[:-1]), axis=0, out=self._counts[1:])
        self._first = np.searchsorted(codes[order], np.arange(n_letters))
        self.n_words = len(words)
        # Suffixes that are whole words, by rank, and which words they are.
        self._whole = np.searchsorted(np.flatnonzero(codes == 0), order[before == 0])

    def _step(self, letters, ranks: np.ndarray) -> np.ndarray:
        """Ranks after putting a letter before suffixes; all letters if ``letters`` is a slice."""
        block, mask = ranks >> 6, (np.uint64(1) << (ranks & 63).astype(np.uint64)) - np.uint64(1)
        if isinstance(letters, slice):
            mask = mask[:, None]
        return self._first[letters] + self._counts[block, letters] + np.bitwise_count(self._bits[block, letters] & mask)

    def near_words(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one letter inserted, deleted or replaced.

        The last ``exact`` letters of a query must match; the error lies before them.
        """
        codes = _codes("".join(queries))
        letters = np.searchsorted(self._alphabet, codes)
        letters = np.where(self._alphabet[np.minimum(letters, len(self._alphabet) - 1)] == codes, letters, len(self._alphabet))
        sizes = np.fromiter(map(len, queries), np.int64, len(queries))
        last, found = np.cumsum(sizes) - 1, [np.zeros(0, np.int64)]
        # Queries matched exactly so far, and those with their error behind them, with the ranks they have reached.
        whole = (np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), self.n_words))
        changed = [whole[0][:0]] * 3
        for matched in range(int(sizes.max(initial=0)) + 1):
            query, low, high = whole
            free = exact[query] <= matched
            query, low, high = query[free], low[free], high[free]
            every = slice(1, len(self._alphabet))
            lows, highs = self._step(every, low), self._step(every, high)
            row, letter = np.nonzero(highs > lows)
            other = (query[row], lows[row, letter], highs[row, letter])
            changed = [np.concatenate(x) for x in zip(changed, other)]  # a letter more

            done = sizes[changed[0]] == matched
            query_done, low_done, high_done = (x[done] for x in changed)
            low_done, high_done = self._step(0, low_done), self._step(0, high_done)
            hit = high_done > low_done  # words are distinct, so at most one is whole
            found.append(query_done[hit] * self.n_words + self._whole[low_done[hit]])

            going = sizes[other[0]] > matched
            query_row, letter = other[0][going], letter[going] + 1
            replaced = letter != letters[last[query_row] - matched]
            more = [(other[0][going][replaced], other[1][going][replaced], other[2][going][replaced])]
            going = sizes[query] > matched
            more.append((query[going], low[going], high[going]))  # a letter less
            whole, changed = self._match(whole, letters, last, sizes, matched), self._match(changed, letters, last, sizes, matched)
            changed = [np.concatenate(x) for x in zip(changed, *more)]
        pairs = np.unique(np.concatenate(found))
        return pairs // max(1, self.n_words), pairs % max(1, self.n_words)

    def _match(self, states, letters, last, sizes, matched):
        """Go on by each query's own next letter; drop what ends or has no such words."""
        going = sizes[states[0]] > matched
        query, low, high = (x[going] for x in states)
        letter = letters[last[query] - matched]
        low, high = self._step(letter, low), self._step(letter, high)
        there = high > low
        return query[there], low[there], high[there]
