import hashlib
import random
from collections import Counter

from marketlens.llm import passages
from marketlens.llm.passages import PASSAGE_BYTES, passage_digests
from marketlens.llm.suffix_sort import deep_shallow_order, neighbour_prefixes
from marketlens.sources.tables import read_table

from .texts import documents, prose


def plain(rows):
    """Digests by counting every passage of every text."""
    texts = [(text or "").encode() for _, text in rows]
    starts = Counter(t[i:i + PASSAGE_BYTES] for t in texts for i in range(len(t) - PASSAGE_BYTES + 1))
    result = Counter()
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - PASSAGE_BYTES + 1):
            if starts[t[i:i + PASSAGE_BYTES]] > 1:
                gone[i:i + PASSAGE_BYTES] = b"\1" * PASSAGE_BYTES
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc_id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return result


def check(df):
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in passage_digests(df).collect()) == plain(rows)


def test_removed_bytes_match_counting_all_passages(spark):
    pick = random.Random(3)
    shared = [prose(i, 130) for i in range(5)]
    rows = []
    for i in range(60):
        parts = [prose(100 + i, 40)]
        for _ in range(3):  # pieces of shared passages, cut at any place
            text, start = pick.choice(shared), pick.randrange(300)
            parts += [text[start:start + pick.choice([380, 399, 400, 401, 500])], prose(pick.randrange(10**6), 9)]
        rows.append((i, "é".join(parts)))
    exact = prose(7, 300)
    rows += [(70, exact[:400]), (71, exact[1:401]), (72, exact[:401]), (73, "a" * 1500), (74, "ab" * 300), (75, "x" * 400),
             (76, None), (77, ""), (None, rows[1][1]), rows[2], rows[2], (3, rows[4][1])]
    check(documents(spark, rows))


def test_no_task_sorts_all_contexts_of_a_common_passage(spark, monkeypatch):
    most, sort = 8, passages.shared_reach

    def limited(left, right):
        assert max(Counter(text[:passages.ANCHOR_BYTES] for text in right).values()) <= most
        return sort(left, right)

    monkeypatch.setattr(passages, "BUCKET_CONTEXTS", most)
    monkeypatch.setattr(passages, "shared_reach", limited)
    common, rare = prose(1, 130), prose(2, 130)
    rows = [(i, prose(100 + i, 60) + common[i % 7:600 - i % 5] + prose(200 + i, 60)) for i in range(40)]
    rows += [(50 + i, prose(300 + i, 60) + rare + prose(400 + i, 60)) for i in range(3)]
    rows += [(60, "a" * 1500), (61, "ab" * 300), (62, common[100:499]), (63, common[50:450]), (64, common[:300] + rare[:300])]
    check(documents(spark, rows))


def test_a_common_passage_is_not_counted_for_each_text_that_has_it(spark, monkeypatch):
    count, counted = passages._count_passages, []

    def recorded(contexts):
        found = count(contexts)
        counted.append(found.count())
        return found

    monkeypatch.setattr(passages, "BUCKET_CONTEXTS", 40)
    monkeypatch.setattr(passages, "_count_passages", recorded)
    common, rare = prose(1, 100), prose(2, 30)
    # A sign of its own on either side, so that texts have no more than the passage in common
    rows = [(i, prose(100 + i, 60) + chr(27 + i) + common + chr(27 + i) + prose(500 + i, 60)) for i in range(100)]
    rows += [(200 + i, prose(700 + i, 60) + common + rare + prose(800 + i, 60)) for i in range(2)]
    check(documents(spark, rows))
    # Only the two texts that go on alike have anything that a sample may lack.
    assert len(counted) == 1 and counted[0] <= 10


def test_passages_that_end_beyond_a_common_one_are_not_hashed_one_by_one(spark, monkeypatch):
    hash_contexts, hashed = passages._hash_contexts, []

    def recorded(contexts, name, hashes):
        found = hash_contexts(contexts, name, hashes)
        hashed.append(found.count())
        return found

    monkeypatch.setattr(passages, "BUCKET_CONTEXTS", 100)
    monkeypatch.setattr(passages, "_hash_contexts", recorded)
    common = prose(1, 100)
    # Texts go on alike for a few bytes in pairs, other pairs before the passage than after it.
    rows = [(i, f"{prose(100 + i, 60)}{chr(300 + i)}<{i % 150:03}>{common}<{i // 2:03}>{chr(300 + i)}{prose(500 + i, 60)}") for i in range(300)]
    check(documents(spark, rows))
    assert hashed and sum(hashed) < len(rows)


def test_stored_documents(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.001", "documents")
    check(df)
    assert passage_digests(df.limit(0)).count() == 0


def test_strings_are_sorted():
    pick = random.Random(8)
    long = bytes(pick.randrange(256) for _ in range(200))
    strings = [long[:pick.randrange(200)] + bytes(pick.randrange(3) for _ in range(pick.randrange(40))) for _ in range(700)]
    strings += [b"", b"\0", b"\0" * 50, b"\0" * 60, long, long]
    order = deep_shallow_order(strings)
    assert sorted(order) == list(range(len(strings))) and [strings[i] for i in order] == sorted(strings)
    shared = neighbour_prefixes(strings, order)
    for a, b, n in zip(order, order[1:], shared[1:]):
        assert strings[a][:n] == strings[b][:n] and strings[a][n:n + 1] != strings[b][n:n + 1] or strings[a] == strings[b]
