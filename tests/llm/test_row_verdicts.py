"""Filters judge each row by itself, also where ids are missing or shared."""

from tallyspark.llm import decontamination, exact_dedup, language_id, simhash
from tests.llm import rows

ONE, TWO, THREE = (rows.prose(seed, 80) for seed in (11, 12, 13))
LEAK = "ten words of a benchmark item that nobody should learn"


def left(spark, pairs, clean):
    docs = spark.createDataFrame([(i, t, "en") for i, t in pairs], "doc_id long, text string, lang string")
    kept = clean(docs)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)


def test_texts_without_a_language(spark):
    pairs = [(None, ONE), (None, "12"), (None, None), (None, TWO), (3, THREE), (3, "34")]
    assert left(spark, pairs, language_id.with_known_language) == sorted([(None, ONE), (None, TWO), (3, THREE)], key=repr)


def test_benchmark_passages(spark):
    items = spark.createDataFrame([(1, LEAK)], "item_id long, text string")
    pairs = [(None, ONE), (None, f"{TWO} {LEAK}"), (None, None), (3, THREE), (3, LEAK)]
    found = left(spark, pairs, lambda docs: decontamination.without_benchmark(docs, items))
    assert found == sorted([(None, ONE), (None, None), (3, THREE)], key=repr)


def test_copies(spark):
    pairs = [(None, ONE), (None, TWO), (1, TWO), (2, ONE + "  x"), (2, TWO), (4, THREE), (4, THREE), (None, "y"), (None, "y"), (5, None), (5, None)]
    expected = [(None, ONE), (1, TWO), (2, ONE + "  x"), (4, THREE), (None, "y"), (5, None)]
    assert left(spark, pairs, exact_dedup.without_duplicates) == sorted(expected, key=repr)


def test_near_copies(spark):
    pairs = [(None, ONE), (None, TWO), (1, TWO.upper()), (2, THREE), (2, TWO), (3, THREE + " "), (3, "y"), (None, "z z"), (None, "Z z"), (5, "w"), (5, "w")]
    found = left(spark, pairs, simhash.without_near_duplicates)
    assert [f for f in found if f[1].lower() != "z z"] == sorted([(None, ONE), (1, TWO.upper()), (2, THREE), (3, "y"), (5, "w")], key=repr)
    assert len(found) == 6
