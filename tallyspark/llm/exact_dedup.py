"""Exact deduplication by a tree merge of digest runs.

Every partition of the input yields one sorted run of text digests. Runs are
merged in rounds: in each, ``FAN_IN`` neighbouring runs exchange their entries
by ranges of digests and keep, per digest, the smallest document id and the
number of documents behind it. A text that a third of all documents share is one entry
per run after the first round, so no task ever meets its whole group.

Two texts count as equal when SHA-256, XXH64 and the byte length of their
normalised forms all agree; every level groups by all three, so an id is only
kept for a group verified by two independent digests.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import only_kept, text_digest, written

FAN_IN = 16
TEXT_KEY = ["digest", "check", "n_bytes"]


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; NULL is empty."""
    # A lone space already is what it should be, so only other runs are rewritten.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among the documents of equal text and
    ``kept`` marks the document that carries it. NULL text counts as empty,
    and all empty texts are equal. A row without an id is kept only if no row
    of its group has one. Rows that repeat an id are the same document: each
    counts in ``group_size``, and all share one ``kept``. Other columns are
    not read. An empty table gives an empty result.
    """
    text = normalised(F.col(text_col)).alias("text")
    digests = written(
        docs.select(F.col(id_col).alias("doc_id"), text).select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text").alias("check"),
            F.octet_length("text").alias("n_bytes"),
            F.spark_partition_id().alias("run"),
        ),
        "text-digests",
    )
    groups = written(_merged(digests).filter("group_size > 1"), "text-groups")
    same_text = [digests[c] == groups[c] for c in TEXT_KEY]
    keep_id = F.when(groups["group_size"].isNull(), digests["doc_id"]).otherwise(groups["keep_id"])
    return digests.join(groups, same_text, "left").select(
        digests["doc_id"],
        keep_id.alias("keep_id"),
        F.coalesce(groups["group_size"], F.lit(1).cast("long")).alias("group_size"),
        digests["doc_id"].eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex(digests["digest"])).alias("text_sha256"),
    )


def merge_rounds(digests: DataFrame) -> Iterator[DataFrame]:
    """The entries after each round, ``run, digest, check, n_bytes, keep_id, group_size``, until one run is left.

    Every run is stored in the order of its digests. In round r a run whose
    number is a multiple of ``FAN_IN ** r`` takes over the runs up to the next
    such number, as in a binomial tree, and merges them with its own.
    """
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    entries, reach = digests.withColumnRenamed("doc_id", "keep_id").withColumn("group_size", F.lit(1).cast("long")), 1
    while True:
        taken = entries.withColumn("run", (F.col("run") - F.col("run") % reach).cast("int"))
        # A range of digests of all runs to merge meets in one task; each run brings a text once.
        merged = taken.repartitionByRange("run", "digest").groupBy("run", *TEXT_KEY)
        merged = merged.agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        entries = written(merged.sortWithinPartitions("run", "digest"), "digest-runs")
        yield entries
        if reach >= runs:
            return
        reach *= FAN_IN


def _merged(digests: DataFrame) -> DataFrame:
    """One entry per text."""
    *_, last = merge_rounds(digests)
    return last.drop("run")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row of ``docs`` for each text: the one kept, and one of those that repeat its id."""
    found = exact_duplicates(docs, id_col, text_col).filter("group_size > 1")
    found = found.select("doc_id", F.unhex("text_sha256").alias("digest"), "kept")
    return only_kept(docs, id_col, text_col, text_digest(normalised(docs[text_col])), found)
