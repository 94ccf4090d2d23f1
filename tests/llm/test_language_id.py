"""Language identification: held-out accuracy, and texts without a language."""

from collections import Counter

from tallyspark.llm import language_id
from tests.llm import rows


def test_held_out_accuracy(spark):
    langs = ["en", "de", "es"] * 40
    texts = [rows.prose(i, 40, lang) for i, lang in enumerate(langs)]
    docs = rows.documents(spark, texts, langs)
    found = language_id.identify_languages(docs.filter("doc_id % 4 = 2"), docs.filter("doc_id % 4 != 2")).collect()
    assert len(found) == 30
    assert sum(r.lang_pred == langs[r.doc_id] for r in found) >= 29
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    texts = rows.odd_texts()
    docs = rows.documents(spark, texts, ["en"] * len(texts))
    docs = rows.with_clashing_columns(docs, "lang_pred", "score", "gram")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, docs).collect()}
    assert found == {i: "en" if any(map(str.isalpha, t or "")) else "und" for i, t in enumerate(texts)}


def test_no_training_rows_and_empty_tables(spark):
    docs = rows.documents(spark, ["some words", None])
    assert [r.lang_pred for r in language_id.identify_languages(docs, docs).collect()] == ["und", "und"]
    assert language_id.identify_languages(docs.limit(0), docs.limit(0)).collect() == []


def test_grams_are_counted_alike_in_pieces(monkeypatch):
    text = rows.prose(8, 500) + "  - 5 " + rows.prose(9, 10, "de")
    cleaned = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    grams = Counter(c for c in cleaned if c != " ")
    grams += Counter(cleaned[i : i + 2] for i in range(len(cleaned) - 1))
    grams += Counter(cleaned[i : i + 3] for i in range(len(cleaned) - 2) if cleaned[i + 1] != " ")
    whole = Counter(dict(zip(*map(lambda a: a.tolist(), language_id.gram_counts(text)))))
    assert sorted(whole.values()) == sorted(grams.values())
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", 17)
    assert Counter(dict(zip(*map(lambda a: a.tolist(), language_id.gram_counts(text))))) == whole


def test_documents_without_a_language_go(spark):
    docs = rows.documents(spark, [rows.prose(1, 30), None, "12 34", rows.prose(2, 5)], ["en", "en", None, None])
    kept = language_id.with_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_without_languages_to_learn_from_all_documents_stay(spark):
    docs = rows.documents(spark, [rows.prose(1, 30), None])
    assert language_id.with_known_language(docs).count() == 2
