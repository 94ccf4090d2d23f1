"""Language identification with rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters, word ends included) by rank. A document is compared by the
out-of-place distance: for each of its own most frequent n-grams, how far its
rank is from the rank in the profile. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: N-grams in a profile, of a language or a document.
PROFILE_SIZE = 400
#: Documents per language that profiles are learnt from, about.
TRAINING_DOCS = 2_000
UNKNOWN = "und"
CHARS_AT_ONCE = 1_000_000
#: Stands for whatever is between two words.
GAP = 1


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of ``text`` and their counts, 21 bits a letter or ``GAP``."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    chars = np.concatenate(([GAP], np.where(_is_letter()[chars], chars, GAP), [GAP])).astype(np.uint32)
    chars = chars[np.concatenate(([True], (chars[1:] != GAP) | (chars[:-1] != GAP)))]
    parts = []
    for at in range(0, len(chars), CHARS_AT_ONCE):
        one = chars[at : at + CHARS_AT_ONCE + 2].astype(np.int64)
        two = (one[:-1] << 21) | one[1:]
        three = (two[:-1] << 21) | one[2:]
        one, two, three = one[:CHARS_AT_ONCE], two[:CHARS_AT_ONCE], three[:CHARS_AT_ONCE]
        inside = ((three >> 21) & 0x1FFFFF) != GAP
        parts.append(_summed(np.concatenate((one[one != GAP], two, three[inside]))))
    return parts[0] if len(parts) == 1 else _summed(*map(np.concatenate, zip(*parts)))


def _summed(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        grams = np.sort(grams)
    else:
        order = np.argsort(grams, kind="stable")
        grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.concatenate(([len(grams) > 0], grams[1:] != grams[:-1]))) if len(grams) else np.empty(0, np.int64)
    if counts is None:
        return grams[first], np.diff(np.append(first, len(grams)))
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE_SIZE`` most frequent n-grams by rank, ties by the n-gram itself."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """Each language's n-grams by rank, learnt from rows with a language and a text.

    About ``TRAINING_DOCS`` documents a language are read, chosen by a hash of
    their ids; a language with fewer gives all it has.
    """
    rows = labelled.select(
        F.xxhash64(F.col(id_col)).alias("pick"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    ).filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    # Hashes are even over all longs, so a share of the documents lies below the same share of that range.
    last = {lang: int(min(TRAINING_DOCS / n, 1) * (2**64 - 2**12)) - 2**63 for lang, n in sizes.items()}
    last |= {lang: 2**63 - 1 for lang, n in sizes.items() if n <= TRAINING_DOCS}
    limit: Column = F.create_map(*[F.lit(x).cast("long") if isinstance(x, int) else F.lit(x) for pair in last.items() for x in pair])[F.col("lang")]
    counts = rows.filter(F.col("pick") <= limit).select("lang", "text").mapInArrow(_counted, "lang string, gram long, n long")
    ranked = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {lang: [] for lang in sorted(last)}
    for row in ranked.filter(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect():
        profiles[row["lang"]].append(row["gram"])
    return {lang: grams for lang, grams in profiles.items() if grams}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            found = gram_counts(text.as_py())
            totals[lang] = _summed(*map(np.concatenate, zip(totals[lang], found))) if lang in totals else found
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


class Profiles:
    """Profiles laid out for comparing one document with all languages at once."""

    def __init__(self, profiles: dict[str, list[int]]) -> None:
        self.languages = list(profiles)
        self.grams = np.unique(np.concatenate([np.array(g, np.int64) for g in profiles.values()] or [np.empty(0, np.int64)]))
        # The last row is for n-grams that no profile has.
        self.ranks = np.full((len(self.grams) + 1, len(profiles)), -1, np.int64)
        for i, grams in enumerate(profiles.values()):
            self.ranks[np.searchsorted(self.grams, grams), i] = np.arange(len(grams))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for equal ranks, 0 for nothing in common."""
        top = most_frequent(*gram_counts(text or ""))
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[at]
        moved = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(moved))
        return self.languages[best], 1.0 - float(moved[best]) / (PROFILE_SIZE * len(top))


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id, lang_pred, score`` per row of ``docs``, learnt from ``labelled``.

    Only the text decides. ``lang_pred`` is ``und`` with score 0 when the text
    is NULL or has no letter, or when ``labelled`` has no usable row; ties go
    to the language first in the alphabet. Repeated rows and ids are judged
    row by row; other columns are not read. An empty table gives an empty result.
    """
    return _judged(docs, learn_profiles(labelled, id_col, text_col, lang_col), id_col, text_col)


def _judged(docs: DataFrame, profiles: dict[str, list[int]], id_col: str, text_col: str) -> DataFrame:
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            found = [known.nearest(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(judged, f"doc_id {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose text has a language; the rest (no text, no letters) go.

    A row that names no language gets the one identified. Where no row has a
    language to learn from, none can be told and all stay as they are. Rows are
    judged one by one where they are; an empty table stays empty.
    """
    profiles = learn_profiles(docs, id_col, text_col, lang_col)
    if not profiles:
        return docs
    place = docs.columns.index(lang_col)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = Profiles(profiles)
        for batch in batches:
            found = pa.array([languages.nearest(text.as_py())[0] for text in batch.column(text_col)], pa.string())
            named = pc.coalesce(batch.column(lang_col), found)
            yield batch.set_column(place, lang_col, named).filter(pc.not_equal(found, UNKNOWN))

    return docs.mapInArrow(known, docs.schema)
