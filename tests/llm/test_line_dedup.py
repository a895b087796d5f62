import random
import tracemalloc

from marketlens.llm.line_dedup import remove_repeated_lines, within_one_edit
from marketlens.llm.shingles import hash_words
from marketlens.sources.tables import read_table

from .texts import documents, prose


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(rows):
    """Texts without lines that equal an earlier line or, from five words on, are one word from it."""
    earlier, left = [], []
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        kept = []
        for line in (text or "").split("\n"):
            words = line.encode().lower().split()
            near = len(words) >= 5 and any(
                len(e) >= 5 and abs(len(words) - len(e)) <= 1 and word_distance(words, e) <= 1 for e in earlier)
            if not words or words not in earlier and not near:
                kept.append(line)
            earlier.append(words)
        left.append((doc_id, None if text is None else "\n".join(kept)))
    return left


def check(df):
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    result = remove_repeated_lines(df)
    assert result.columns == df.columns
    got = [(r.doc_id, r.text) for r in result.collect()]
    assert len(got) == len(rows) and set(got) == set(plain(rows))


def test_lines_match_comparing_all_pairs(spark):
    pick = random.Random(2)
    lines = [" ".join(pick.choice("abcd") for _ in range(pick.randint(3, 8))) for _ in range(120)]
    rows = [(i, "\n".join(pick.choice(lines) for _ in range(5))) for i in range(25)]
    rows += [(100 + i, f"page {i} of the long report\n{prose(i, 30)}") for i in range(40)]  # one made-up template
    rows += [(200, None), (201, ""), (202, "\n\n"), (None, prose(3, 40)), (3, rows[3][1]), (203, "A  B c\td a\r\n")]
    check(documents(spark, rows))


def test_short_lines_go_only_if_equal(spark):
    df = documents(spark, [(1, "All rights reserved.\nhome\n\n"), (2, "all  rights reserved.\nAll rights granted.\n\nHome\nend")])
    assert {r.doc_id: r.text for r in remove_repeated_lines(df).collect()} == {
        1: "All rights reserved.\nhome\n\n", 2: "All rights granted.\n\nend"}


def test_stored_documents_keep_their_first_lines(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.001", "documents").where("n_chars < 1500")
    check(df)
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_one_edit():
    pick = random.Random(4)
    for _ in range(3000):
        a, b = ([pick.choice("ab") for _ in range(pick.randint(0, 5))] for _ in range(2))
        assert within_one_edit(a, b) == (word_distance(a, b) <= 1), (a, b)


def test_hashed_words_take_no_memory_afterwards():
    tracemalloc.start()
    try:
        assert len(set(hash_words(b"word%d" % i for i in range(50_000)).tolist())) == 50_000
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()
