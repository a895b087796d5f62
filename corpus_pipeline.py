"""From raw documents to training sequences, stage by stage.

Each stage is a function of the session, the documents that its predecessor kept
and the folder of stored tables. All but the last return documents with the same
columns; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.decontamination import remove_leaks
from marketlens.llm.line_dedup import remove_repeated_lines
from marketlens.llm.near_duplicates import distinct_documents
from marketlens.llm.packing import pack_documents
from marketlens.llm.pieces import tokenizer_path
from marketlens.llm.quality import good_documents
from marketlens.operators.components import staged
from marketlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that aren't running text."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that stand earlier in the corpus, up to one word."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the stored benchmark."""
    return remove_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences that need no padding."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; what each returns is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
