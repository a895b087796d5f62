r"""Chat transcripts as training text that reads back to the very same turns.

A turn is written ``### role: text</turn>`` and a line break. Texts that hold
such marks themselves would read back differently, so every turn is rendered,
parsed again and compared with its source; only where they differ are its
reserved characters written as ``\\``, ``\h``, ``\l`` and ``\c``. A turn that
still differed would fail the job.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from .expressions import let

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
MARKS = ("###", "</turn>")  # never inside a turn, even where it would still read back
LEARNED_ROLE = "assistant"
RESERVED = {"#": r"\h", "<": r"\l", ":": r"\c"}


def _escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, code in RESERVED.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def _unescape(text: Column) -> Column:
    def restore(part):
        for char, code in RESERVED.items():
            part = F.replace(part, F.lit(code), F.lit(char))
        return part

    # Between doubled backslashes, each one left starts a code.
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(
        F.split(text, r"\\\\", -1), restore), "\\")).otherwise(text)


def parse_turn(written: Column) -> Column:
    """(role, text) of one turn without its end mark; null if it isn't a turn."""
    def split(body):
        return let(F.substring_index(body, ROLE_END, 1), lambda role: F.when(
            F.contains(body, F.lit(ROLE_END)) & ~reduce(or_, (F.contains(body, F.lit(m)) for m in MARKS)),
            F.struct(_unescape(role).alias("role"), _unescape(
                F.substr(body, F.char_length(role) + len(ROLE_END) + 1)).alias("text"))))

    return F.when(F.startswith(written, F.lit(TURN_START)),
                  let(F.substr(written, F.lit(len(TURN_START) + 1)), split))


def parse_conversation(formatted: Column) -> Column:
    """All turns of a formatted conversation, in order."""
    return F.transform(F.filter(F.split(formatted, TURN_END, -1), lambda turn: turn != ""), parse_turn)


def _reads_back(role: Column, text: Column, written_role: Column, written_text: Column) -> Column:
    turn = F.concat(F.lit(TURN_START), written_role, F.lit(ROLE_END), written_text, F.lit(TURN_END))
    return F.coalesce(let(parse_conversation(turn), lambda turns: (F.size(turns) == 1)
                          & (F.get(turns, 0)["role"] == role) & (F.get(turns, 0)["text"] == text)), F.lit(False))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): ``conv_id`` and ``segments``.

    The texts of the segments, joined, are the training text; ``loss`` marks
    those to learn, the texts of the assistant's turns. Turns stand by ``turn``,
    nulls first, then by role and text; repeated rows are all kept. A null role
    or text counts as empty, rows without ``conv_id`` form one conversation, and
    other columns are left out. Rendering and checking happen row by row before
    rows meet; a conversation is one training text and has to fit a row.
    """
    role, text = F.col("role"), F.col("text")
    segment = "struct<text:string,loss:boolean>"
    written = F.coalesce(
        F.when(_reads_back(role, text, role, text), F.struct(role.alias("role"), text.alias("text"))),
        F.when(_reads_back(role, text, _escape(role), _escape(text)),
               F.struct(_escape(role).alias("role"), _escape(text).alias("text"))),
        F.raise_error(F.lit("a turn doesn't read back")).cast("struct<role:string,text:string>"))
    rendered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"))
                .select("conv_id", "turn", (role == LEARNED_ROLE).alias("learned"), written.alias("written")))

    def segments(turn):
        return F.array(*(F.struct(part.alias("text"), loss.alias("loss")).cast(segment) for part, loss in (
            (F.concat(F.lit(TURN_START), turn["written"]["role"], F.lit(ROLE_END)), F.lit(False)),
            (turn["written"]["text"], turn["learned"]), (F.lit(TURN_END), F.lit(False)))))

    return (rendered.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "written", "learned"))).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: turns, learned text, sizes."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")
    return (formatted.select("conv_id", F.array_join("segments.text", "").alias("formatted"), learned.alias("learned"))
            .select("conv_id", "formatted", "learned", parse_conversation(F.col("formatted")).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
