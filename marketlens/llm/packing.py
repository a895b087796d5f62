"""Packing documents into training sequences without padding.

Each document's tokens are cut into runs of the longest sequence length and,
for the rest, runs whose lengths are the powers of two in its binary form. Each
run is a sequence of its own, so that no sequence crosses documents, and
sequences of one length share a bucket from which batches are drawn.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ..sources.tables import read_table
from .pieces import piece_encoder, share_tokenizer, tokenizer_path

SEQUENCE_TOKENS = 4096
END_ID = 2


def run_lengths(n_tokens: int, longest: int) -> list[int]:
    """``n_tokens`` as runs of ``longest``, then falling powers of two."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [
        1 << bit for bit in range(longest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """One row per sequence of ``docs`` (doc_id, text), with its token ids.

    Returns ``doc_id``, ``start`` (the document's tokens before it), ``length``
    (also the bucket to batch by), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (``end_id`` included), ``sequence_id`` and ``offset``.

    ``longest`` must be a power of two. A null or empty text gives one sequence
    with ``end_id`` alone. Repeated rows are packed each on their own; null ids
    stay null; other columns are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    tokenizer, end = share_tokenizer(docs.sparkSession, tokenizer_file), end_id.to_bytes(4, "little")

    def cut(batches):
        encoder = piece_encoder(tokenizer.value)
        for batch in batches:
            # Ids take several times the room of their text, so a batch goes out in slices.
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                row, start, length, total, ids = [], [], [], [], []
                for i, text in enumerate(part["text"]):
                    tokens, done = encoder.encode(text.as_py() or "") + end, 0
                    for n in run_lengths(len(tokens) // 4, longest):
                        row.append(i)
                        start.append(done)
                        length.append(n)
                        total.append(len(tokens) // 4)
                        ids.append(tokens[4 * done:4 * (done + n)])
                        done += n
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row, pa.int32())), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    schema = StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in ("start", "length", "doc_tokens")),
                         StructField("ids", BinaryType())])
    return (docs.select("doc_id", "text").mapInArrow(cut, schema)
            .select("doc_id", "start", "length", "ids", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def sequence_digests(packed: DataFrame) -> DataFrame:
    """Packed sequences with a checksum in place of their ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents packed under the word vocabulary."""
    docs = read_table(spark, folder, "documents")
    return sequence_digests(pack_documents(docs, tokenizer_path("word_bpe_49k.json")))
