"""Counting tokens with a transducer whose chunk maps compose.

The tokenizer is compiled, as texts are read, to a deterministic transducer:
each transition reads one piece of text between two sure token boundaries and
is annotated with the number of tokens it emits. Its state is the text read
since the last sure boundary. A chunk of text cut anywhere therefore maps every
incoming state in the same way: it finishes the open piece with its ``head``,
emits a fixed number of ``inner`` tokens, and leaves its ``tail`` open. Such
maps compose associatively, so the chunks of a long text are mapped on their
own and combined by a prefix scan in pairs.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import read_table
from .pieces import KEPT_PIECES, piece_encoder, pieces, share_tokenizer, tokenizer_path

CHUNK_CHARS = 1 << 18
TOKEN_LIMIT = 1024


class ChunkMap(NamedTuple):
    """What a chunk does to any incoming state; without a boundary in it, ``tail`` is None."""

    head: str
    inner: int = 0
    tail: str | None = None


class TokenTransducer:
    """Transitions and the tokens they emit, compiled on first use."""

    def __init__(self, tokenizer_json: str):
        self._encoder = piece_encoder(tokenizer_json)
        self._emitted: dict[str, int] = {}

    def emitted(self, parts: list[str]) -> int:
        """Tokens emitted along a path of transitions."""
        try:
            return sum(map(self._emitted.__getitem__, parts))
        except KeyError:
            if len(self._emitted) > KEPT_PIECES:
                self._emitted.clear()
            new = [p for p in set(parts) if p not in self._emitted]
            self._emitted.update(zip(new, self._encoder.token_counts(new)))
            return sum(map(self._emitted.__getitem__, parts))

    def chunk_map(self, chunk: str) -> ChunkMap:
        parts = pieces(chunk)
        if len(parts) < 2:
            return ChunkMap(chunk)
        return ChunkMap(parts[0], self.emitted(parts[1:-1]), parts[-1])

    def compose(self, first: ChunkMap, then: ChunkMap) -> ChunkMap:
        if first.tail is None:
            return ChunkMap(first.head + then.head, then.inner, then.tail)
        if then.tail is None:
            return ChunkMap(first.head, first.inner, first.tail + then.head)
        joint = self.emitted(pieces(first.tail + then.head))
        return ChunkMap(first.head, first.inner + joint + then.inner, then.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text."""
        if len(text) <= chunk_chars:
            return self.emitted(pieces(text))
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            odd = maps[len(maps) // 2 * 2:]
            maps = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
        head, inner, tail = maps[0]
        return self.emitted(pieces(head)) + inner + self.emitted(pieces(tail or ""))


@lru_cache(maxsize=2)
def token_transducer(tokenizer_json: str) -> TokenTransducer:
    """One transducer for each tokenizer and worker."""
    return TokenTransducer(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts are those of the tokenizers library for the whole text, without
    added special tokens, truncation or padding. A null text counts as empty;
    repeated rows and null ids stay as they are; other columns are left out.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_file)

    def count_batches(batches):
        transducer = token_transducer(tokenizer.value)
        for batch in batches:
            counts = [transducer.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = StructType([docs.schema["doc_id"], StructField("n_bytes", LongType()),
                         StructField("n_tokens", LongType())])
    return (rows.mapInArrow(count_batches, schema)
            .withColumn("over_limit", F.col("n_tokens") > token_limit))


def document_token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all stored documents under the byte-level vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
