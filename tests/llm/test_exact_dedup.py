"""Exact deduplication against a dictionary of normalised texts."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tallyspark.llm import exact_dedup
from tests.llm import rows


def expected(pairs):
    groups = defaultdict(list)
    for doc_id, text in pairs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def result(docs):
    return sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()), key=repr)


def test_groups_match_a_dictionary_of_texts(spark):
    texts = rows.odd_texts() + [rows.prose(5, 20)] * 300 + [rows.prose(i % 40, 12) for i in range(200)]
    docs = rows.with_clashing_columns(rows.documents(spark, texts).repartition(40), "digest", "keep_id", "run", "kept")
    assert result(docs) == expected(enumerate(texts))


def test_rows_without_an_id_and_repeated_rows(spark):
    pairs = [(None, "a b"), (7, "a  b"), (7, "a b"), (3, None), (3, ""), (None, "alone"), (9, "a b")]
    docs = spark.createDataFrame(pairs, "doc_id long, text string")
    assert result(docs) == expected(pairs)


def test_empty_table(spark):
    assert result(rows.documents(spark, [])) == []


def test_one_document_of_each_text_stays(spark):
    docs = rows.documents(spark, ["b  a", "c", "b a", None, ""])
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]


def test_runs_stay_sorted_and_merge_in_binomial_order(spark):
    """In file order, each run's digests ascend after every round; runs 0 to 39 become 0, 16, 32, then 0."""
    digest = F.unhex(F.sha2((F.col("id") % 90).cast("string"), 256))
    table = spark.range(400).select(
        F.col("id").alias("doc_id"), digest.alias("digest"), (F.col("id") % 90).alias("check"), F.lit(1).alias("n_bytes"), (F.col("id") % 40).cast("int").alias("run")
    )
    numbers = []
    for entries in exact_dedup.merge_rounds(table):
        placed = entries.select("*", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("place")).collect()
        placed.sort(key=lambda r: (r.file.rsplit("/", 1)[1], r.place))
        assert [(r.run, bytes(r.digest)) for r in placed] == sorted({(r.run, bytes(r.digest)) for r in placed})
        assert sum(r.group_size for r in placed) == 400
        numbers.append(sorted({r.run for r in placed}))
    assert numbers == [list(range(40)), [0, 16, 32], [0]]
    assert {(r.check, r.keep_id, r.group_size) for r in placed} == {(i, i, 5 if i < 40 else 4) for i in range(90)}
