"""Removing every byte of a passage that occurs anywhere else in the corpus.

A passage is any string of 400 bytes. Sorting all suffixes of a corpus would find
the repeated ones, but most suffixes have no partner, so only some are sorted:

1. The 32-byte strings with the smallest hash in any passage are its anchors.
   Equal passages have equal anchors at equal places.
2. Anchors are grouped by their string. An anchor's context is all that its own
   passages cover, those in which no other string has a smaller hash. So copies of
   a common passage have equal contexts but for the anchors next to its ends.
   Contexts that occur twice are repeated as a whole.
3. Where an anchor has different contexts, the texts after the anchor and the
   reversed texts before it are sorted as suffixes. Their common prefixes tell
   for every passage around the anchor whether another context has it as well.
4. An anchor with more contexts than one task should sort has them dealt over
   tasks in the order of their texts, so that those which agree furthest meet: first
   by the texts after the anchor, then by those before it. Each task also sorts one
   sample of them all, which settles common passages. Passages that neither order
   settles are counted by their hashes, many neighbouring ones at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.components import staged
from ..sources.tables import read_table
from .bit_filters import bit_array, in_bit_array, join_few, likely_rows
from .line_dedup import same_row
from .perfect_hash import mix
from .suffix_sort import common_prefix, deep_shallow_order, neighbour_prefixes

PASSAGE_BYTES, ANCHOR_BYTES = 400, 32
MOST_BEFORE = PASSAGE_BYTES - ANCHOR_BYTES
BUCKET_CONTEXTS = 4000
SAMPLE_SHARE = 4  # one in so many of the contexts that a task sorts is from the sample
STRETCH = 16
_BYTE_HASHES = mix(np.arange(256), 31)


def _sliding(choose, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[:len(values) - (width - span)], values[width - span:])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all passages in ``text``, and where the first and last passage of each start."""
    if len(text) < PASSAGE_BYTES:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none
    hashes, span = _BYTE_HASHES[np.frombuffer(text, np.uint8)], 1
    while span < ANCHOR_BYTES:
        hashes = hashes[:-span] * _BYTE_HASHES[span] + hashes[span:]
        span *= 2
    hashes = mix(hashes, 0) | np.uint64(1)
    width = MOST_BEFORE + 1
    least = _sliding(np.minimum, hashes, width)
    at = np.flatnonzero(_sliding(np.maximum, np.pad(least, width - 1), width) == hashes)
    # Neighbouring passages with one smallest hash are a run; anchors come in the order of their runs.
    ends = np.append(np.flatnonzero(least[1:] != least[:-1]), len(least) - 1)
    run = np.append(0, np.cumsum(hashes[at][1:] != hashes[at][:-1]))
    return at, hashes[at], np.maximum(np.append(0, ends[:-1] + 1)[run], at - MOST_BEFORE), np.minimum(ends[run], at)


def _find_anchors(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for offset in range(0, len(batch), 500):
                part = batch.slice(offset, 500)
                rows, places, keys, contexts, before, after = [], [], [], [], [], []
                for row, text in enumerate(part["text"]):
                    text = text.as_py() or b""
                    at, hashes, first, last = anchors(text)
                    rows.append(np.full(len(at), row))
                    places.append(at)
                    keys.append(hashes)
                    before.append(at - first)
                    after.append(last + PASSAGE_BYTES - at)
                    contexts += [xxhash.xxh3_64_intdigest(text[a:b + PASSAGE_BYTES], p - a)
                                 for p, a, b in zip(at.tolist(), first.tolist(), last.tolist())]
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(row), part["text_hash"].take(row), pa.array(np.concatenate(places), pa.int64()),
                     pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.array(contexts, np.uint64).view(np.int64)),
                     pa.array(np.concatenate(before), pa.int32()), pa.array(np.concatenate(after), pa.int32())],
                    ["doc_id", "text_hash", "at", "anchor", "context", "before", "after"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, at long, anchor long, context long, before int, after int")


def _equal_passages(left: list[bytes], right: list[bytes]):
    """For each place of the anchor in a passage: the contexts that have one, equal passages side by side.

    ``left`` are the reversed texts before the anchors, ``right`` the texts from
    them on. Yields the place, the contexts' rows, and which equal the row before.
    """
    n = len(left)
    sides = []
    for strings in (left, right):
        order = deep_shallow_order(strings)
        sides.append((np.array(order), neighbour_prefixes(strings, order), np.fromiter(map(len, strings), np.int64, n)))
    (left_order, left_shared, left_size), (right_order, right_shared, right_size) = sides
    left_class, right_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for before in range(min(MOST_BEFORE, left_size.max()) + 1):
        after = PASSAGE_BYTES - before
        # Strings are in one class if they agree that far; sorting puts them side by side.
        left_class[left_order] = np.cumsum(left_shared < before)
        right_class[right_order] = np.cumsum(right_shared < after)
        rows = np.flatnonzero((left_size >= before) & (right_size >= after))
        if len(rows) < 2:
            continue
        passage = left_class[rows] * (n + 1) + right_class[rows]
        order = np.argsort(passage, kind="stable")
        yield before, rows[order], np.append(False, passage[order][1:] == passage[order][:-1])


def shared_reach(left: list[bytes], right: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How far passages shared with another context reach before and after each anchor.

    (0, 0) where no passage is shared.
    """
    most, least = np.full(len(left), -1), np.full(len(left), PASSAGE_BYTES + 1)
    for before, rows, same in _equal_passages(left, right):
        found = rows[same | np.append(same[1:], False)]
        most[found] = before
        least[found] = np.minimum(least[found], before)
    shared = most >= 0
    return np.where(shared, most, 0), np.where(shared, PASSAGE_BYTES - least, 0)


def sample_passages(left: list[bytes], right: list[bytes], n_sample: int) -> tuple[np.ndarray, np.ndarray]:
    """By the anchor's place in them: passages of each context that one of the first ``n_sample`` has, and those that any other has."""
    sampled, shared = np.zeros((2, len(left), MOST_BEFORE + 1), bool)
    for before, rows, same in _equal_passages(left, right):
        group = np.cumsum(~same) - 1
        sampled[rows, before] = np.bincount(group, rows < n_sample)[group] > 0
        shared[rows, before] = np.bincount(group)[group] > 1
    return sampled, shared


def _stretches(left: bytes, right: bytes, held: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The passages of an anchor, up to STRETCH neighbours at a time, without stretches that are ``held`` throughout.

    Each stretch has its first and last place of the anchor in a passage, the hash
    of what a whole stretch there has in common, and the hash of all that its
    passages cover.
    """
    text, at, least, found = left + right, len(left), PASSAGE_BYTES - len(right), []
    for start in range(least - least % STRETCH, at + 1, STRETCH):
        end = min(start + STRETCH - 1, MOST_BEFORE)
        first, last = max(start, least), min(end, at)
        if not held[first:last + 1].all():
            found.append((first, last, xxhash.xxh3_64_intdigest(text[at - start:at + PASSAGE_BYTES - end], start),
                          xxhash.xxh3_64_intdigest(text[at - last:at + PASSAGE_BYTES - first], last)))
    return found


def _hash_contexts(contexts: DataFrame, name: str, hashes) -> DataFrame:
    """Rows (first, last, key, ``name``) that ``hashes`` makes of each context's ``left``, ``right`` and ``held``."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows, found = [], []
                for row, (left, right, held, context) in enumerate(zip(*(part[c].to_pylist() for c in ("left", "right", "held", "context")))):
                    some = hashes(left, right, np.unpackbits(np.frombuffer(held, np.uint8)).view(bool), context % (1 << 64))
                    found += some
                    rows += [row] * len(some)
                rows, found = pa.array(rows, pa.int32()), np.array(found, np.uint64).reshape(-1, 4).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["anchor"].take(rows), part["context"].take(rows), pa.array(found[:, 0].astype(np.int32)),
                     pa.array(found[:, 1].astype(np.int32)), pa.array(found[:, 2]), pa.array(found[:, 3])],
                    ["anchor", "context", "first", "last", "key", name])

    return contexts.mapInArrow(run, f"anchor long, context long, first int, last int, key long, {name} long")


def _count_passages(contexts: DataFrame) -> DataFrame:
    """Reach of shared passages that aren't ``held``, for any number of ``contexts`` (anchor, context, left, right, held).

    Equal passages are held by all contexts or by none. Contexts that agree on all
    that a stretch covers share each of its passages, and one of them can stand for
    all. Others can only share a passage of the stretch if they agree on what all its
    passages have in common. Single passages are counted just for those, and for the
    ones that stand for several.
    """
    parts = _hash_contexts(contexts, "whole", lambda left, right, held, _: _stretches(left, right, held))
    met = staged(parts.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min("context").alias("context")), "stretches")
    unsettled = met.groupBy("key").agg(F.sum("n").alias("n"), F.min("n").alias("least")).where("n > 1 and least = 1").select("key")
    open_stretches = join_few(met.select("key", "context"), "key", unsettled, "unsettled-stretches")
    # Both are hashes, so together they are one of the pair.
    chosen = contexts.sparkSession.sparkContext.broadcast(
        bit_array(open_stretches.select(F.col("key").bitwiseXOR(F.col("context")).alias("pair")), "pair"))

    def passages(left, right, held, context):
        text, at, parts = left + right, len(left), _stretches(left, right, held)
        pairs = np.array([common ^ context for _, _, common, _ in parts], np.uint64)
        # The anchor's place is the seed: two anchors in one passage don't make it two.
        return [(b, b, xxhash.xxh3_64_intdigest(text[at - b:at - b + PASSAGE_BYTES], b), 0)
                for (first, last, _, _), wanted in zip(parts, in_bit_array(chosen.value, pairs)) if wanted
                for b in range(first, last + 1) if not held[b]]

    single = _hash_contexts(contexts, "none", passages)
    repeated = single.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = [join_few(parts, "whole", met.where("n > 1").select("whole"), "shared-stretches"),
              join_few(single, "key", repeated, "repeated-hashes")]
    first_last = [df.select("anchor", "context", "first", "last") for df in shared]
    return (first_last[0].union(first_last[1]).groupBy("anchor", "context")
            .agg(F.max("last").alias("reach_before"), (PASSAGE_BYTES - F.min("first")).alias("reach_after")))


def _compare_neighbours(contexts: DataFrame, n_sample: int, before_anchor: bool) -> DataFrame:
    """Compares ``contexts`` (anchor, context, n, left, right, held, side) that are neighbours by ``side``, and ``n_sample`` with all.

    ``side`` is the text from the anchor on or, if ``before_anchor``, the reversed
    one before it. A passage is settled, so ``held`` from then on, if the sample has
    it or if all contexts that agree as far on that side are in one task. Contexts
    keep their texts only while some passage isn't settled.
    """
    n_probes, size = max(1, BUCKET_CONTEXTS // SAMPLE_SHARE), max(1, BUCKET_CONTEXTS - n_sample)
    place = F.struct("side", "context")
    # Contexts are hashes, so their remainders pick evenly.
    bounds = (contexts.where(F.pmod(F.xxhash64("context"), "n") < n_probes).groupBy("anchor")
              .agg(F.sort_array(F.collect_list(place)).alias("places"), F.greatest(F.lit(1), F.floor(n_probes * size / F.max("n"))).alias("step"))
              .select("anchor", F.filter("places", lambda _, i: (i + 1) % F.col("step") == 0).alias("bounds")))
    last = F.coalesce(F.array_size("bounds"), F.lit(0))
    share = F.coalesce(F.array_size(F.filter("bounds", lambda bound: bound <= place)), F.lit(0))
    sampled = F.pmod("context", "n") < n_sample
    columns, places = contexts.columns, np.arange(MOST_BEFORE + 1)
    needed = places if before_anchor else PASSAGE_BYTES - places
    dealt = contexts.join(F.broadcast(bounds), "anchor", "left").select(
        *columns, sampled.alias("sampled"), last.alias("last"),
        F.explode(F.when(sampled, F.sequence(F.lit(0), last)).otherwise(F.array(share))).alias("share"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sample, rest, parts = group[group["sampled"]], group[~group["sampled"]].sort_values(["side", "context"]), []
        size, share, last = max(1, BUCKET_CONTEXTS - len(sample)), int(group["share"].iat[0]), int(group["last"].iat[0])
        for at in range(0, max(1, len(rest)), size):
            part, sides = pd.concat([sample, rest[at:at + size]]), list(rest["side"][at:at + size])
            left, right = [text[::-1] for text in part["left"]], list(part["right"])
            held, shared = sample_passages(left, right, len(sample))
            # Whatever agrees with a context beyond this part agrees as far with the part's first or last.
            edges = (sides[:1] if at or share else []) + (sides[-1:] if at + size < len(rest) or share < last else [])
            beyond = np.array([max((common_prefix(side, edge) for edge in edges), default=-1) for side in part["side"]])
            held |= part["sampled"].to_numpy()[:, None] | (needed > beyond[:, None])
            held |= np.unpackbits(np.frombuffer(b"".join(part["held"]), np.uint8).reshape(len(part), -1), axis=1, count=MOST_BEFORE + 1).view(bool)
            own = (places <= np.array([*map(len, left)])[:, None]) & (places >= PASSAGE_BYTES - np.array([*map(len, right)])[:, None])
            found, is_open = shared.any(axis=1), (own & ~held).any(axis=1)
            part = part.assign(reach_before=np.where(found, MOST_BEFORE - shared[:, ::-1].argmax(axis=1), 0),
                               reach_after=np.where(found, PASSAGE_BYTES - shared.argmax(axis=1), 0),
                               side=left, held=[bits.tobytes() for bits in np.packbits(held, axis=1)])
            part.loc[~is_open, ["left", "right", "held", "side"]] = None
            parts.append(part[found | is_open])
        return pd.concat(parts)[[*columns, "reach_before", "reach_after"]]

    return staged(dealt.groupBy("anchor", "share").applyInPandas(
        compare, "anchor long, context long, n long, left binary, right binary, held binary, side binary, reach_before int, reach_after int"),
        "crowded-contexts")


def _compare_crowded(contexts: DataFrame) -> DataFrame:
    """What ``shared_reach`` finds, for ``contexts`` (anchor, context, n, left, right) of anchors that have very many (``n``)."""
    none_held = F.lit(bytes(MOST_BEFORE // 8 + 1))
    contexts = staged(contexts.select("anchor", "context", "n", "left", "right"), "dealt-contexts").select(
        "*", none_held.alias("held"), F.col("right").alias("side"))
    after = _compare_neighbours(contexts, max(1, BUCKET_CONTEXTS // SAMPLE_SHARE), False)
    before = _compare_neighbours(after.where("held is not null").select(contexts.columns), 0, True)
    reach = ["anchor", "context", "reach_before", "reach_after"]
    return (after.union(before).where("reach_after > 0").select(reach)
            .union(_count_passages(before.where("held is not null")).select(reach))
            .groupBy("anchor", "context").agg(F.max("reach_before").alias("reach_before"), F.max("reach_after").alias("reach_after")))


def _compare_contexts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Reach of shared passages for anchors that have several contexts (``n``)."""
    wanted = staged(contexts.select("place.*", "anchor", "context", "n").groupBy("doc_id", "text_hash")
                    .agg(F.collect_list(F.struct("at", "before", "after", "anchor", "context", "n")).alias("places")), "wanted-contexts")
    texts = (likely_rows(docs, "text_hash", wanted).alias("d").join(wanted.alias("w"), same_row("d", "w"))
             .dropDuplicates(["doc_id", "text_hash"]).select("text", F.explode("places").alias("p")))
    # substring counts bytes of a binary from 1
    cut = texts.select("p.anchor", "p.context", "p.n", F.expr("substring(text, cast(p.at - p.before + 1 as int), p.before)").alias("left"),
                       F.expr("substring(text, cast(p.at + 1 as int), p.after)").alias("right"))
    crowded = F.col("n") > BUCKET_CONTEXTS
    n_crowded = F.size(F.filter("places", lambda p: p["n"] > BUCKET_CONTEXTS))
    n_contexts, n_crowded = (n or 0 for n in wanted.agg(F.sum(F.size("places") - n_crowded), F.sum(n_crowded)).first())
    buckets = max(1, n_contexts // BUCKET_CONTEXTS)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        before, after = shared_reach([text[::-1] for text in group["left"]], list(group["right"]))
        found = after > 0
        return pd.DataFrame({"anchor": group["anchor"][found], "context": group["context"][found],
                             "reach_before": before[found], "reach_after": after[found]})

    compared = (cut.where(~crowded).groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
                .applyInPandas(compare, "anchor long, context long, reach_before int, reach_after int"))
    if not n_crowded:
        return compared
    return compared.union(_compare_crowded(cut.where(crowded)))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per text of ``docs`` (doc_id long, text) that has any: its repeated parts.

    ``spans`` are the maximal runs of bytes (start, end exclusive) covered by
    passages of 400 bytes that also start anywhere else, in the same document or
    another; ``kept`` is the rest of the text's UTF-8 bytes, joined. Repeated rows
    are copies of each other and share one result. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    found = staged(_find_anchors(docs), "anchors")
    often = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = staged(join_few(found, "anchor", often, "repeated-keys"), "repeated-anchors")

    contexts = staged(found.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_hash", "doc_id", "at", "before", "after")).alias("place")), "contexts")
    several = contexts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    compared = _compare_contexts(docs, join_few(contexts, "anchor", several, "varied-anchors"))
    copied = contexts.where("copies > 1").select("anchor", "context", F.lit(True).alias("copied"))
    reach = copied.join(compared, ["anchor", "context"], "full")

    before = F.when(F.col("copied"), F.col("before")).otherwise(F.col("reach_before"))
    after = F.when(F.col("copied"), F.col("after")).otherwise(F.col("reach_after"))
    parts = staged(found.join(reach, ["anchor", "context"])
             .select("doc_id", "text_hash", F.struct((F.col("at") - before).alias("start"), (F.col("at") + after).alias("end")).alias("part"))
             .where("part.end is not null").groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("part")).alias("parts")), "repeated-parts")

    def cut(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                spans, kept = [], []
                for text, parts in zip(part["text"], part["parts"]):
                    text, runs = text.as_py(), []
                    for start, end in zip(parts.values.field("start").to_pylist(), parts.values.field("end").to_pylist()):
                        if runs and start <= runs[-1]["end"]:
                            runs[-1]["end"] = max(runs[-1]["end"], end)
                        else:
                            runs.append({"start": start, "end": end})
                    ends = [0, *(run["end"] for run in runs)]
                    kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(run["start"] for run in runs), len(text)])))
                    spans.append(runs)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                     pa.array(kept, pa.binary())], ["doc_id", "text_hash", "spans", "kept"])

    return (likely_rows(docs, "text_hash", parts).alias("d").join(parts.alias("p"), same_row("d", "p"))
            .select("d.doc_id", "d.text_hash", "text", "parts")
            .mapInArrow(cut, "doc_id long, text_hash long, spans array<struct<start:long,end:long>>, kept binary"))


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its size, what repeated passages take from it and the digest of the rest.

    A null text counts as empty.
    """
    span_bytes = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    cut = (repeated_passages(docs).select("doc_id", "text_hash", span_bytes.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                                          F.sha2("kept", 256).alias("kept_sha256")).dropDuplicates(["doc_id", "text_hash"]))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256"))
    return (rows.alias("r").join(cut.alias("c"), same_row("r", "c"), "left")
            .select("r.doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
                    F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256")))


def document_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from each stored document."""
    return passage_digests(read_table(spark, folder, "documents"))
