"""Grouping the spellings of a word that differ by one letter.

Of two words that differ by one letter, one half of either is the same in both.
So each word is searched twice in FM-indexes of the vocabulary: once with its
second half matched exactly and one error allowed in the first, once the other
way round. Words with a half in common are neighbours when sorted from that
side. The vocabulary is therefore sorted from both sides and cut into ranges
that are indexed on their own, and a word goes only to the ranges in which its
half occurs.
"""

from __future__ import annotations

import math
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..operators.components import staged
from .word_index import WordIndex

LEAST_LETTERS, LEAST_COUNT, FORM_RATIO = 7, 2, 10
INDEX_WORDS = 30_000  # words in one range, a few MB of index
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row for each run of Latin letters in ``docs`` (doc_id, text): ``doc_id`` and ``word``.

    Only A-Z are put in lower case. A null text has no words.
    """
    word = F.col("word")
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))
            .select("doc_id", F.when(word.rlike("[A-Z]"), F.translate(word, _UPPER, _LOWER)).otherwise(word).alias("word")))


def _near_words(vocabulary: DataFrame, n_words: int, from_end: bool) -> DataFrame:
    """Per word with near words that share its half on one side: their number and the commonest of them."""
    ranges = math.ceil(max(1, n_words) / INDEX_WORDS)
    # Words are read from the side of the half that must match.
    key = F.reverse("word") if from_end else F.col("word")
    sorted_words = staged(vocabulary.select(key.alias("key"), "n").repartitionByRange(ranges, "key")
                          .withColumn("range", F.spark_partition_id()), "sorted-words")
    # One row for each range.
    found = sorted(sorted_words.groupBy("range").agg(F.min("key").alias("key")).collect(), key=lambda row: row.key)
    firsts, numbers = [row.key for row in found], [row.range for row in found]

    def exact_letters(size: int) -> int:
        return size - size // 2 if from_end else size // 2

    def route(batches):
        """Each word as a part of its range, then as a query to every range that may hold its half."""
        for batch in batches:
            rows, to = [], []
            for row, key in enumerate(batch["key"].to_pylist()):
                half = key[:exact_letters(len(key))]
                for i in range(max(0, bisect_right(firsts, half) - 1), bisect_right(firsts, half + "\U0010ffff")):
                    rows.append(row)
                    to.append(numbers[i])
            asked = batch.select(["key", "n"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["range"], pa.array([False] * len(batch)), batch["key"], batch["n"]],
                                             ["range", "query", "key", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array([True] * len(to)), asked["key"], asked["n"]],
                                             ["range", "query", "key", "n"])

    def search(batches):
        words, parts, index = [], [], None
        for batch in batches:
            queries = batch["query"].to_numpy(zero_copy_only=False)
            n_index = len(queries) - int(queries.sum())  # they come first
            words += batch["key"].slice(0, n_index).to_pylist()
            parts.append(batch["n"].slice(0, n_index).to_numpy())
            asked = batch["key"].slice(n_index).to_pylist()
            if not asked:
                continue
            if index is None:
                # The index matches from the end of its words, so they are turned round.
                index, counts = WordIndex([word[::-1] for word in words]), np.concatenate(parts)
                words = [word[::-1] for word in words] if from_end else words
                place = np.empty(len(words), np.int64)
                place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
            query, near = index.near_words([word[::-1] for word in asked],
                                           np.array([exact_letters(len(word)) for word in asked]))
            asked = [word[::-1] for word in asked] if from_end else asked
            if not from_end:  # pairs that share the second half as well are found from that side
                other = np.array([not words[w].endswith(asked[q][len(asked[q]) // 2:]) for q, w in zip(query, near)], bool)
                query, near = query[other], near[other]
            order = np.lexsort([place[near], -counts[near], query])
            query, near = query[order], near[order]
            some, first, n_near = np.unique(query, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([asked[q] for q in some], pa.string()), pa.array(n_near, pa.int64()),
                 pa.array(counts[near[first]], pa.int64()), pa.array([words[w] for w in near[first]], pa.string())],
                ["word", "n_near", "near_n", "near"])

    return (sorted_words.mapInArrow(route, "range int, query boolean, key string, n long")
            .repartitionById(max(numbers, default=0) + 1, F.col("range")).sortWithinPartitions("query")
            .mapInArrow(search, "word string, n_near long, near_n long, near string"))


def _with_roots(forms: DataFrame, most_links: int) -> DataFrame:
    """``forms`` (word, form) with the last form that following them leads to."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, most_links - 1).bit_length()):  # each round doubles the links followed
        roots = staged(roots, "roots")
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      form_ratio: int = FORM_RATIO) -> DataFrame:
    """Per distinct word among ``words`` (a row for each time it occurs): its count and common form.

    Words with fewer letters or occurrences are left out. Two words are near if
    they differ by one letter inserted, deleted or replaced. A word's ``form`` is
    its commonest near word (of equals the first in code-point order), if that
    occurs ``form_ratio`` times as often; ``root`` is where following forms ends.
    Also returns ``n``, ``n_near`` and ``form_n``. Null words don't count; other
    columns are left out.
    """
    vocabulary = staged(words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= least_count), "vocabulary")
    n_words, most = vocabulary.agg(F.count("*"), F.max("n")).first()
    near = _near_words(vocabulary, n_words, True).union(_near_words(vocabulary, n_words, False))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= form_ratio * F.col("n")
    found = staged(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    # Each link leads to a word at least form_ratio times as common.
    most_links = int(math.log(max(1, most or 1), form_ratio)) + 1 if form_ratio > 1 else n_words
    roots = _with_roots(found.where("form is not null").select("word", "form"), most_links)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
