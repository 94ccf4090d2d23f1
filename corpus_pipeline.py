"""A training corpus from raw documents: identify, deduplicate, clean, pack.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables, and
returns what is left of ``docs``; the last returns the packed pieces. Between
two stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import queries
from tallyspark.llm.decontamination import without_benchmark
from tallyspark.llm.exact_dedup import without_duplicates
from tallyspark.llm.language_id import with_known_language
from tallyspark.llm.packing import pack
from tallyspark.llm.shared import written
from tallyspark.llm.simhash import without_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language."""
    return with_known_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints."""
    return without_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a ten-word passage of the benchmark."""
    return without_benchmark(docs, queries.table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 4096 tokens."""
    return pack(docs, queries.tokenizer_path(), queries.END_OF_DOCUMENT, queries.SEQUENCE_TOKENS)


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "corpus-stage")
    return STAGES[-1][1](spark, docs, folder)
