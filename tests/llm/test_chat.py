import hashlib
import random

from marketlens.llm.chat import conversation_digests, format_conversations
from marketlens.sources.tables import read_table


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(turns):
    source = {}
    for r in turns.collect():
        source.setdefault(r.conv_id, []).append(((r.turn is not None, r.turn), r.role or "", r.text or ""))
    found = {r.conv_id: r for r in conversation_digests(format_conversations(turns)).collect()}
    assert found.keys() == source.keys()
    for conv_id, rows in source.items():
        rows.sort(key=lambda r: r[0])
        learned = "".join(text for _, role, text in rows if role == "assistant")
        r = found[conv_id]
        assert r.n_turns == len(rows)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in rows)), conv_id
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_stored_conversations_read_back(spark, data_root):
    check(read_table(spark, f"{data_root}/sf0.001", "conversations"))


def test_texts_with_the_templates_own_marks_read_back(spark):
    # Made-up turns that imitate the template and its escapes.
    pick = random.Random(1)
    parts = ["### ", "###", "assistant", ": ", ":", "</turn>", "</turn>\n", "\n", "\\", "\\\\", "\\h", "\\l", "\\c", "<", "#", "é", "👍", ""]
    rows = [(conv, turn, pick.choice(["user", "assistant", "a: b", "\\c", "", None]),
             "".join(pick.choice(parts) for _ in range(pick.randint(0, 7)))) for conv in range(150) for turn in range(4)]
    rows += [(None, 0, "user", None), (None, None, "assistant", "no turn"), (200, 0, "user", "x" * 300_000)]
    check(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))


def test_plain_turns_are_written_as_they_are(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", r"a \n b", "x"), (1, 0, "user", "hi", "y"), (1, 0, "user", "hi", "y")],
                                  "conv_id long, turn long, role string, text string, segments string")
    segments = format_conversations(turns).first().segments
    assert "".join(s.text for s in segments) == "### user: hi</turn>\n### user: hi</turn>\n### assistant: a \\n b</turn>\n"
    assert [s.text for s in segments if s.loss] == [r"a \n b"]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(empty).count() == 0
