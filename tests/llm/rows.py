"""Small invented corpora for the tests, and checks that many operators share."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

STEMS = {
    "en": "the and with that of rain river stone bread window under morning quiet letter walk green".split(),
    "de": "der und mit dass von Regen Fluß Stein Brötchen Fenster unter Morgen ruhig Brief gehen grün".split(),
    "es": "el y con que de lluvia río piedra pan ventana bajo mañana tranquila carta andar verde".split(),
}


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Invented sentences from a fixed list of words."""
    pick = random.Random(seed)
    words = [pick.choice(STEMS[lang]) + pick.choice(["", "", "", ".", ",", "\n"]) for _ in range(n_words)]
    return " ".join(words)


def documents(spark, texts, langs=None):
    """A table of documents with the given texts, ids counting from 0."""
    langs = langs or [None] * len(texts)
    rows = [(i, t, g, "s", None if t is None else len(t)) for i, (t, g) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, repeated, very long and non-ASCII texts."""
    base = prose(1, 60)
    return [None, "", " \n\t", base, base, base.replace(" ", "  "), "x", "é", "\x00\x01", "🌧 ₂ ½ ǅ Σς İ", prose(2, 30_000), "a" * 50_000, prose(3, 9)]


def with_clashing_columns(docs, *names):
    """``docs`` with extra columns named like those an operator returns or uses itself."""
    from pyspark.sql import functions as F

    return docs.withColumns({name: F.lit("clash") for name in names})
