"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with
the same columns; the last one returns packed pieces of tokens instead. ``root``
holds the Parquet tables that a stage needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableload.llm.decontamination import without_benchmark
from tableload.llm.line_dedup import without_repeated_lines
from tableload.llm.near_duplicates import without_near_duplicates
from tableload.llm.packing import packed_sequences
from tableload.llm.quality import keep_good
from tableload.llm.storage import read_table, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return keep_good(docs, read_table(spark, root, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that repeat an earlier document's out of otherwise new texts."""
    return without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn the documents into token pieces, placed in sequences of fixed size."""
    return packed_sequences(docs)


STAGES = [
    ("keep good documents", keep_good_documents),
    ("remove repeated lines", remove_repeated_lines),
    ("remove near duplicates", remove_near_duplicates),
    ("remove benchmark passages", remove_benchmark_passages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored
    before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
