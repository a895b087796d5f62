from collections import Counter

from marketlens.llm.decontamination import find_leaks, remove_leaks, sketch_size
from marketlens.sources.tables import read_table

from .texts import documents, prose


def plain_leaks(docs, items):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    texts = {(r.doc_id, r.text): shingles(r.text) for r in docs.select("doc_id", "text").collect()}
    found = Counter()
    for item_id, text in {(r.item_id, r.text) for r in items.collect()}:
        wanted = shingles(text)
        for (doc_id, _), have in texts.items():
            shared = len(wanted & have)
            if wanted and shared >= 0.8 * len(wanted):
                found[doc_id, item_id, shared, len(wanted)] += 1
    return found


def check(docs, items):
    expected = plain_leaks(docs, items)
    assert Counter((r.doc_id, r.item_id, r.shared, r.n_shingles) for r in find_leaks(docs, items).collect()) == expected
    return expected


def test_leaks_match_comparing_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert check(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def test_short_items_in_long_documents(spark):
    item, other = prose(1, 30), prose(2, 17)
    words = item.split(" ")
    rows = [(1, prose(3, 6000) + " " + item.upper() + " " + prose(4, 6000)), (2, prose(5, 100)), (3, None), (4, ""),
            (5, " ".join([*words[:15], "changed", *words[16:]])), (6, " ".join(words[:15])), (7, other), (7, other), (None, item)]
    items = spark.createDataFrame([(1, item, "x"), (2, other, "y"), (3, "too short", "z"), (4, None, "z"), (None, prose(5, 40), "z")],
                                  "item_id long, text string, shared string")
    docs = documents(spark, rows)
    found = check(docs, items)
    assert {doc_id for doc_id, *_ in found} >= {1, 2, 7, None}
    left = remove_leaks(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows} - {d for d, *_ in found}
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0


def test_texts_under_one_id_are_judged_apart(spark):
    item = prose(1, 30)
    words, clean = item.split(" "), prose(5, 60)
    halves = [" ".join(words[:17]), " ".join(words[13:])]  # together they hold the whole item
    rows = [(None, item), (None, clean), (None, item + " more"), (4, item), (4, clean), (4, clean), (5, halves[0]), (5, halves[1])]
    items = spark.createDataFrame([(None, item), (None, prose(6, 30)), (2, prose(7, 30)), (2, prose(8, 12) + " " + halves[0])],
                                  "item_id long, text string")
    docs = documents(spark, rows)
    check(docs, items)
    left = Counter((r.doc_id, r.text) for r in remove_leaks(docs, items).collect())
    assert left == Counter(r for r in rows if item not in r[1])


def test_a_document_with_the_required_part_meets_the_sketch():
    for n in range(1, 300):
        most_absent = n - -(-8 * n // 10)
        assert sketch_size(n, 0.8) > most_absent
