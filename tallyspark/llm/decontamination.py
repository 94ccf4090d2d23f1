"""Benchmark decontamination with Wu-Manber multi-pattern search.

Every window of ten consecutive words of a benchmark item is a pattern, and
documents are searched for all patterns at once. A table tells for each block
of bytes how far the search may move on without missing a pattern; where it
may not move, the block's bucket gives the patterns that end there, and a
direct comparison confirms or refutes each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import text_slices, written

WINDOW = 10
#: Benchmark text searched for in one pass over the documents, in bytes.
BLOCK_BYTES = 2_000_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPACE, BARRIER = 32, 1
#: Lower-cased bytes of words; all others are white space.
TO_WORDS = np.array([b if WORD.match(bytes([b])) else SPACE for b in bytes(range(256)).lower()], np.uint8)
BITS = 18
SPREAD = np.uint64(0x9E3779B97F4A7C15)
LANE = 1_024
FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def windows(text: bytes, size: int = WINDOW) -> list[bytes]:
    """The word windows of one item, a space before and after each word."""
    words = WORD.findall(text.lower())
    return [b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(len(words) - size, 0) + 1)] if words else []


class PatternGroup:
    """Wu-Manber tables for patterns of similar length."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.patterns = patterns
        self.least = min(map(len, patterns))
        self.block = min(8, self.least)
        heads = np.frombuffer(b"".join(p[: self.least] for p in patterns), np.uint8).reshape(-1, self.least)
        self.mask = np.uint64((1 << 64) - (1 << 8 * (8 - self.block)))
        self.shift = np.full(1 << BITS, self.least - self.block + 1, np.int64)
        for end in range(self.block, self.least + 1):
            padded = np.zeros((len(patterns), 8), np.uint8)
            padded[:, 8 - self.block :] = heads[:, end - self.block : end]
            values = padded.view("<u8").ravel()
            np.minimum.at(self.shift, self._slot(values), self.least - end)
        self.order = np.argsort(values, kind="stable")
        self.suffixes = values[self.order]
        padded[:, : self.block] = heads[:, : self.block]
        padded[:, self.block :] = 0
        self.prefixes = padded.view("<u8").ravel()[self.order]

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values * SPREAD) >> np.uint64(64 - BITS)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, pattern) of every occurrence in ``text``, which starts with 8 bytes to spare."""
        ending = np.ndarray(max(len(text) - 7, 0), "<u8", text, 0, (1,))  # [i]: the 8 bytes up to i + 7
        # Many stretches of the text are searched side by side.
        at = np.arange(8 + self.least - 1, len(text), LANE)
        stop = np.minimum(at + LANE, len(text))
        places, blocks = [], []
        while len(at):
            values = ending[at - 7] & self.mask
            step = self.shift[self._slot(values)]
            if not step.all():
                places.append(at[step == 0])
                blocks.append(values[step == 0])
            at = at + np.maximum(step, 1)
            if not (live := at < stop).all():
                at, stop = at[live], stop[live]
        if places:
            yield from self._confirmed(text, ending, np.concatenate(places), np.concatenate(blocks))

    def _confirmed(self, text: bytes, ending: np.ndarray, places: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, bytes]]:
        starts = places - self.least + 1
        low = np.searchsorted(self.suffixes, blocks, "left")
        count = np.searchsorted(self.suffixes, blocks, "right") - low
        prefix = np.uint64((1 << 8 * self.block) - 1)
        for some in np.array_split(np.flatnonzero(count), len(count) // 4_096 + 1):
            many = count[some]
            first = np.repeat(low[some] - np.cumsum(many) + many, many)
            entry, start = first + np.arange(len(first)), np.repeat(starts[some], many)
            head = ending[np.minimum(start, len(ending) - 1)]
            alike = (head & prefix == self.prefixes[entry]) | (start >= len(ending))
            for s, e in zip(start[alike].tolist(), self.order[entry[alike]].tolist()):
                if text.startswith(self.patterns[e], s):
                    yield s, self.patterns[e]


class BenchmarkIndex:
    """The windows of some benchmark items, ready to search for."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]]) -> None:
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            for window in windows(text):
                self.items[window] |= {item} - {None}
        by_length = defaultdict(list)
        for window in self.items:
            by_length[min(len(window).bit_length(), 7)].append(window)
        self.groups = [PatternGroup(patterns) for patterns in by_length.values()]

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, dict[int, list[dict]], dict[int, set[str]]]:
        """Word counts of ``texts``; per text with hits, the runs of hit words and the items."""
        joined = b" " * 10 + b"   ".join(texts) + b"   "
        chars = TO_WORDS[np.frombuffer(joined, np.uint8)]
        barriers = 8 + np.cumsum([0, *(len(t) + 3 for t in texts)])
        chars[barriers] = BARRIER
        once = np.ones(len(chars), bool)
        once[9:] = (chars[9:] != SPACE) | (chars[8:-1] != SPACE)
        chars = chars[once]
        spaces, barriers = np.flatnonzero(chars == SPACE), np.flatnonzero(chars == BARRIER)
        first = np.searchsorted(spaces, barriers)  # a text's words follow its spaces but the last
        counts = np.diff(first) - 1
        hits = [hit for group in self.groups for hit in group.search(chars.tobytes())]
        if not hits:
            return counts, {}, {}
        start = np.searchsorted(spaces, [s for s, _ in hits])
        change = np.zeros(len(spaces) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + np.array([w.count(b" ") - 1 for _, w in hits]), -1)
        covered = np.concatenate(([0], np.cumsum(change) > 0, [0]))
        edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
        spans, items = defaultdict(list), defaultdict(set)
        for text, (a, b) in zip((np.searchsorted(first, edges[:, 0], "right") - 1).tolist(), edges.tolist()):
            spans[text].append({"start": a - int(first[text]), "end": b - int(first[text])})
        for text, (_, window) in zip((np.searchsorted(first, start, "right") - 1).tolist(), hits):
            items[text] |= self.items[window]
        return counts, spans, items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, spans, items`` per row of ``docs``.

    ``spans`` holds the runs of words (start, end; counted from 0, end
    exclusive) inside occurrences of benchmark windows, ``items`` the ids (as
    text, sorted) of the items they come from. An item of fewer than ten words
    is one window. NULL and word-less texts have no words and no hits, on
    either side; an item without an id marks words but is not listed. Items
    and rows that repeat count once and row by row. Other columns are not
    read. An empty table on either side gives no rows or no hits.

    The benchmark is taken in blocks of ``BLOCK_BYTES``; each block is one
    pass over the documents, so a large benchmark costs time, not memory.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = _blocks(benchmark.select(F.col(item_col).cast("string"), F.encode(F.col(item_text_col).cast("string"), "UTF-8")))
    block, following = next(blocks, []), next(blocks, None)
    if following is None:
        return _searched(source, block)
    rows = source.withColumn("row", F.monotonically_increasing_id())
    rows = written(rows, "decontamination-input")
    found = written(_searched(rows, block), "benchmark-hits")
    while following is not None:
        found = found.unionByName(written(_searched(rows, following).filter(F.size("spans") > 0), "benchmark-hits"))
        following = next(blocks, None)
    merged = found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        _joined_spans(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.drop("row")


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    block, size = [], 0
    for item, text in items.dropna(subset=[items.columns[1]]).toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    if block:
        yield block


def _searched(source: DataFrame, items: list[tuple[str | None, bytes]]) -> DataFrame:
    kept = [f for f in source.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            for start, end in text_slices(batch, "text"):
                part = batch.slice(start, end - start)
                texts = [t or b"" for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                counts, spans, found = index.search(texts)
                columns = [
                    pa.array(counts, pa.int64()),
                    pa.array([spans.get(i, []) for i in range(len(texts))], pa.list_(span)),
                    pa.array([sorted(found.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), *columns], [*(f.name for f in kept), "n_words", "spans", "items"]
                )

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return source.mapInArrow(run, f"{columns}, {FOUND}")


def _joined_spans(spans):
    """Sorted spans with those that touch or overlap made one."""
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, s: F.concat(
        F.slice(done, 1, F.size(done) - 1),
        F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end"))),
    )
    step = lambda done, s: F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["start"]), joined(done, s)).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), step)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window.

    Rows are searched one by one where they are, so no text moves. NULL and
    word-less texts hold no window and stay. An empty table stays empty, and
    an empty benchmark leaves all rows.
    """
    blocks = _blocks(benchmark.select(F.col(item_col).cast("string"), F.encode(F.col(item_text_col).cast("string"), "UTF-8")))
    for number, block in enumerate(blocks):
        # One search at a time, so that a worker holds the tables of one block.
        docs = _clean(written(docs, "decontamination-input") if number else docs, block, text_col)
    return docs


def _clean(docs: DataFrame, items: list[tuple[str | None, bytes]], text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items)
        for batch in batches:
            for start, end in text_slices(batch, text_col):
                part = batch.slice(start, end - start)
                _, spans, _ = index.search([t or b"" for t in part.column(text_col).cast(pa.large_binary()).to_pylist()])
                yield part.filter(pa.array([not spans.get(i) for i in range(part.num_rows)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
