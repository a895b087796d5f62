"""Token ids of a corpus in binary shards with constant-time access by document.

A token set is a folder with one pair of files for each shard, and a Parquet
table ``manifest`` that lists the shards in document order:

* ``<shard>.ids`` holds nothing but the ids, as little-endian unsigned integers
  of 16 bits (32 where the vocabulary needs them), so that it can be mapped to
  memory as one array.
* ``<shard>.index.npz`` holds a minimal perfect hash of the shard's document
  keys. A key's slot gives its fingerprint, which tells absent keys, its first
  row and the number of its rows; ``offsets`` gives each row's ids.

Shard files get a new name in each attempt of a task, and only the manifest,
committed by Spark, makes them part of the set: a repeated or lost task leaves
at most an unlisted file.
"""

from __future__ import annotations

import io
import uuid
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .packing import END_ID
from .perfect_hash import PerfectHash, mix
from .pieces import piece_encoder, share_tokenizer, tokenizer_path

NULL_KEY = -(1 << 63)  # stands for a null doc_id in the files
FINGERPRINT_SEED = 1000


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, FINGERPRINT_SEED) >> np.uint64(32)).astype(np.uint32)


def _write_shard(folder: str, rows, dtype: str) -> dict:
    """Write (key, ids) rows, sorted by key, as one shard; its manifest entry."""
    files, root = fs.FileSystem.from_uri(folder)
    name, keys, offsets = uuid.uuid4().hex, [], [0]
    with files.open_output_stream(f"{root}/{name}.ids") as out:
        for key, ids in rows:
            values = np.frombuffer(ids, "<u4")
            out.write(values.astype(dtype).tobytes())
            keys.append(key)
            offsets.append(offsets[-1] + len(values))
    distinct, first, copies = np.unique(np.array(keys, np.int64), return_index=True, return_counts=True)
    table = PerfectHash.build(distinct)
    order = np.argsort(table.slots(distinct))
    index = io.BytesIO()
    np.savez(index, keys=np.array(keys, np.int64), offsets=np.array(offsets, np.int64), sizes=table.sizes,
             bits=table.bits, leftover=table.leftover, fingerprints=_fingerprints(distinct[order]),
             first=first[order], copies=copies[order])
    with files.open_output_stream(f"{root}/{name}.index.npz") as out:
        out.write(index.getvalue())
    return {"shard": name, "dtype": dtype, "first_key": keys[0], "last_key": keys[-1],
            "n_docs": len(keys), "n_tokens": offsets[-1]}


class TokenShard:
    """One shard's ids, by document key."""

    def __init__(self, folder: str, shard: str, dtype: str):
        files, root = fs.FileSystem.from_uri(folder)
        with files.open_input_file(f"{root}/{shard}.index.npz") as f:
            index = np.load(io.BytesIO(f.read()))
        self.keys, self.offsets = index["keys"], index["offsets"]
        self._hash = PerfectHash(index["sizes"], index["bits"], index["leftover"])
        self._fingerprints, self._first, self._copies = index["fingerprints"], index["first"], index["copies"]
        self._file, self._dtype = files.open_input_file(f"{root}/{shard}.ids"), np.dtype(dtype)

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its first row and number of rows; (-1, 0) for absent keys."""
        keys = np.asarray(keys, np.int64)
        slots = self._hash.slots(keys)
        found = (slots >= 0) & (self._fingerprints[slots] == _fingerprints(keys))
        return np.where(found, self._first[slots], -1), np.where(found, self._copies[slots], 0)

    def ids(self, row: int) -> np.ndarray:
        """The ids of one row, read from its place in the payload."""
        start, end = int(self.offsets[row]), int(self.offsets[row + 1])
        width = self._dtype.itemsize
        return np.frombuffer(self._file.read_at((end - start) * width, start * width), self._dtype)

    def get(self, key: int) -> list[np.ndarray]:
        """All documents with this key; empty if there is none."""
        first, copies = self.rows(np.array([key]))
        return [self.ids(row) for row in range(int(first[0]), int(first[0] + copies[0]))]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (doc_id long, text) as a token set in ``folder``; returns its manifest.

    Documents follow one another by ascending doc_id, nulls first, and each
    ends with ``end_id``; a null or empty text is ``end_id`` alone. Rows with
    equal doc_id are all kept, in the order of their texts' hashes. Other
    columns are left out. ``folder`` must be new and reachable by all executors.
    """
    spark = docs.sparkSession
    tokenizer, end = share_tokenizer(spark, tokenizer_file), end_id.to_bytes(4, "little")
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)

    def write(batches):
        encoder = piece_encoder(tokenizer.value)

        def rows():
            for batch in batches:
                for key, text in zip(batch["doc_id"], batch["text"]):
                    key = key.as_py()
                    yield NULL_KEY if key is None else key, encoder.encode(text.as_py() or "") + end

        found = rows()
        first = next(found, None)
        if first is not None:
            entry = _write_shard(folder, chain([first], found), encoder.id_dtype(end_id))
            yield pa.RecordBatch.from_pylist([entry])

    tie = F.xxhash64("text")
    (docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(write, "shard string, dtype string, first_key long, last_key long, n_docs long, n_tokens long")
     .write.parquet(f"{folder}/manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a token set with ``start``, the ids of all shards before each."""
    # One row for each shard, not for each document, so one task can add them up.
    before = Window.orderBy("first_key", "last_key", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/manifest")
            .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token set: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Ids are found through each shard's index. ``start`` counts the ids of all
    documents before it; the checksum is over little-endian 32-bit ids.
    """

    def read(batches):
        for batch in batches:
            for entry in batch.to_pylist():
                shard = TokenShard(folder, entry["shard"], entry["dtype"])
                keys = np.unique(shard.keys)
                first, copies = shard.rows(keys)
                rows = np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                sums = [zlib.crc32(shard.ids(row).astype("<u4").tobytes()) for row in rows]
                ids = np.repeat(keys, copies)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NULL_KEY), pa.array(entry["start"] + shard.offsets[rows]),
                     pa.array(shard.offsets[rows + 1] - shard.offsets[rows]), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = read_manifest(spark, folder)
    tasks = max(1, spark.read.parquet(f"{folder}/manifest").count())
    return (manifest.select("shard", "dtype", "start").repartition(tasks)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all stored documents as a token set and read it back."""
    target = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer_path("byte_bpe_50k.json"))
    return read_token_documents(spark, target)
