"""Filters of fixed size that spare joins most rows without a partner.

Each key sets one of 2**24 bits by its leading bits. However many keys there
are, a filter is at most 2**18 rows of 64 bits, so every task can have it. A set
bit proves nothing: rows that pass still need the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ..operators.components import staged

FILTER_BITS = 24


def bit_words(keys: DataFrame, column: str) -> DataFrame:
    """The bits that the hashes in ``column`` (long) set: ``word`` and its ``bits``."""
    place = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    return (keys.select(F.shiftright(place, 6).alias("word"), (place % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def _bit_is_set(df: DataFrame, column: str, words: DataFrame):
    place = F.shiftrightunsigned(df[column], 64 - FILTER_BITS)
    return (F.shiftright(place, 6) == words["_word"]) & F.getbit(words["_bits"], (place % 64).cast("int")).cast("boolean")


def likely_rows(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose hash in ``column`` may be among those of ``keys``."""
    words = F.broadcast(bit_words(keys, column).toDF("_word", "_bits"))
    return df.join(words, _bit_is_set(df, column, words), "left_semi")


def other_rows(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows that ``likely_rows`` leaves out, none of which is among ``keys``."""
    words = F.broadcast(bit_words(keys, column).toDF("_word", "_bits"))
    return df.join(words, _bit_is_set(df, column, words), "left_anti")


def join_few(df: DataFrame, column: str, keys: DataFrame, label: str) -> DataFrame:
    """``df`` joined with ``keys`` on a hash that few of its rows share with them."""
    keys = staged(keys, label)
    return likely_rows(df, column, keys).join(keys, column)


def bit_array(keys: DataFrame, column: str) -> np.ndarray:
    """The same filter as an array for tasks that run Python."""
    words = bit_words(keys, column).toArrow()
    found = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint64)


def in_bit_array(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
