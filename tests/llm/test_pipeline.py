"""The whole pipeline and its filters on small invented corpora."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import decontamination, exact_dedup, language_id, shared, simhash
from tests.llm import rows

LEAK = "ten words of a benchmark item that nobody should learn"


def test_run_from_start_to_end(spark, scratch):
    """One text of each kind goes; what is left is packed whole."""
    clean = {i: rows.prose(i, 120, lang) for i, lang in enumerate(["en", "de", "es"] * 12)}
    texts = {**clean, 100: clean[0], 101: clean[1].replace(" ", "  "), 102: clean[6].upper(), 103: f"{clean[3]} {rows.prose(90, 40)} {LEAK}", 104: "123 456", 105: None}
    langs = {i: lang for i, lang in enumerate(["en", "de", "es"] * 12)}
    table = [(i, t, langs.get(i), "s", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(table, rows.SCHEMA).repartition(3).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).groupBy("doc_id").agg(F.sum("length").alias("length"), F.first("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in pieces} == set(clean)
    assert all(r.length == r.all for r in pieces)


FILTERS = {
    "language": language_id.with_known_language,
    "copies": exact_dedup.without_duplicates,
    "near copies": simhash.without_near_duplicates,
    "benchmark": lambda docs: decontamination.without_benchmark(docs, docs.sparkSession.createDataFrame([(1, LEAK)], "item_id long, text string")),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns_and_bear_empty_tables(spark, name):
    names = ["row", "id", "digest", "n", "kept", "place", "marks", "lang_pred", "spans", "Extra Name"]
    docs = rows.with_clashing_columns(rows.documents(spark, [rows.prose(1, 90), rows.prose(1, 90), LEAK, None], ["en"] * 4), *names)
    left = FILTERS[name](docs)
    assert left.columns == docs.columns and left.schema.simpleString() == docs.schema.simpleString()
    kept = left.collect()
    assert 0 < len(kept) <= 4 and all(r.n == "clash" and r["Extra Name"] == "clash" for r in kept)
    empty = FILTERS[name](docs.limit(0))
    assert empty.columns == docs.columns and empty.collect() == []


def test_rows_without_a_language_get_the_identified_one(spark):
    docs = rows.documents(spark, [rows.prose(i, 80, lang) for i, lang in enumerate(["en", "de", "en", "de"])], ["en", "de", None, None])
    assert [r.lang for r in language_id.with_known_language(docs).orderBy("doc_id").collect()] == ["en", "de", "en", "de"]


def test_a_full_bitmap_still_gives_the_right_rows(spark, monkeypatch):
    """With a single bit every row is looked up in the list."""
    monkeypatch.setattr(shared, "MOST_MARKS", 1)
    docs = rows.documents(spark, ["a", "b", "a", "c", "b", "b", None, ""])
    assert sorted(r.doc_id for r in exact_dedup.without_duplicates(docs).collect()) == [0, 1, 3, 6]
