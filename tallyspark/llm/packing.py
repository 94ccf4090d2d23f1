"""Packing of tokenised documents into fixed-length training sequences.

Documents keep their order: each partition's tokens form one stream, which is
cut into sequences of at most ``size`` tokens. The cuts are chosen by dynamic
programming among document and sentence ends, so that padding plus a penalty
for each document cut in two is smallest. Sequences are padded to ``size``,
but for those whose length is a power of two. The best earlier cut within reach is
kept by a monotone queue, so the work grows with the number of sentences.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import text_slices
from tallyspark.llm.word_tokens import WordEncoder, word_encoder

#: What it costs to cut a document at a sentence end, or within a sentence, in padding tokens.
SENTENCE_CUT, WORD_CUT = 8, 32
#: A sentence longer than this may also be cut every so many tokens.
LONG_SENTENCE = 256
#: Bytes of text that are encoded at once; encoding takes many times their memory.
TEXT_AT_ONCE = 1_000_000
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int, final: bool) -> list[int]:
    """The places to cut at, ascending, so that no sequence is longer than ``size``.

    A sequence costs its padding up to ``size``, or nothing if its length is a
    power of two, and the penalty of the place where it ends. The queue finds
    the best start by padding; starts a power of two away are tried besides.
    ``places`` are ascending positions after 0 where a cut is allowed, at most
    ``size`` apart. With ``final`` the last place is cut; otherwise the best
    cut within ``size`` of it ends the list.
    """
    spots, costs = [0, *places.tolist()], [0, *penalties.tolist()]
    starts, first = _unpadded(np.array(spots), size)
    total, before = [0] * len(spots), [0] * len(spots)
    queue: deque[int] = deque([0])  # ascending in total + place
    value = [0] * len(spots)
    for j in range(1, len(spots)):
        place = spots[j]
        while spots[queue[0]] < place - size:
            queue.popleft()
        best = queue[0]
        before[j] = best
        total[j] = value[best] + size - place + costs[j]
        for i in starts[first[j] : first[j + 1]]:
            if total[i] + costs[j] < total[j]:
                before[j], total[j] = i, total[i] + costs[j]
        value[j] = total[j] + place
        while queue and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    at = len(spots) - 1
    if not final:
        at = min((j for j in range(1, len(spots)) if spots[j] > spots[-1] - size), key=lambda j: (total[j], -j))
    cuts = []
    while at:
        cuts.append(spots[at])
        at = before[at]
    return cuts[::-1]


def _unpadded(spots: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """The earlier spots a power of two before each spot, one spot after another, and where each spot's begin."""
    pairs = []
    for length in (1 << k for k in reversed(range(size.bit_length()))):
        at = np.searchsorted(spots, spots - length)
        found = np.flatnonzero(spots[at] == spots - length)
        pairs.append(np.stack((found, at[found])))
    ends, starts = np.concatenate(pairs, axis=1)
    order = np.argsort(ends, kind="stable")  # longer sequences first
    return starts[order].tolist(), np.searchsorted(ends[order], np.arange(len(spots) + 1)).tolist()


class Packer:
    """Cuts one stream of documents into sequences and lists their pieces."""

    def __init__(self, size: int, first_sequence: int) -> None:
        self.size = size
        self.sequence = first_sequence
        self.ids = np.empty(0, "<u4")
        self.places = np.empty(0, np.int64)
        self.penalties = np.empty(0, np.int64)
        self.docs: list[tuple[object, int, int]] = []  # id, start and end; both count from the first id held

    def add(self, names: list, ids: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray) -> None:
        held = len(self.ids)
        starts = np.concatenate(([0], ends[:-1]))
        self.docs += zip(names, (starts + held).tolist(), (ends + held).tolist())
        cost = np.zeros(len(ids) + 1, np.int64)  # what a cut after so many ids costs; 0: no cut there
        cost[sentence_ends] = SENTENCE_CUT
        cost[ends] = -1
        natural = np.flatnonzero(cost)
        gaps = np.diff(natural, prepend=0)
        most = min(LONG_SENTENCE, self.size)
        for end, gap in zip(natural[gaps > most].tolist(), gaps[gaps > most].tolist()):
            cost[end - gap + most : end : most] = WORD_CUT
        places = np.flatnonzero(cost)
        penalties = np.maximum(cost[places], 0)
        self.ids = np.concatenate((self.ids, ids))
        self.places = np.concatenate((self.places, places + held))
        self.penalties = np.concatenate((self.penalties, penalties))

    def pieces(self, final: bool) -> list[tuple]:
        """The pieces of all sequences that are settled; the rest waits for more documents."""
        if not len(self.ids) or (not final and len(self.ids) < 16 * self.size):
            return []
        found, doc, start = [], 0, 0
        raw = memoryview(self.ids.view(np.uint8))
        for end in best_cuts(self.places, self.penalties, self.size, final):
            at = start
            while at < end:
                name, first, last = self.docs[doc]
                stop = min(last, end)
                crc = zlib.crc32(raw[4 * at : 4 * stop])
                found.append((name, at - first, stop - at, crc, last - first, self.sequence, at - start))
                doc += stop == last
                at = stop
            self.sequence += 1
            start = end
        self.ids = self.ids[start:].copy()
        rest = self.places > start
        self.places, self.penalties = self.places[rest] - start, self.penalties[rest]
        self.docs = [(name, first - start, last - start) for name, first, last in self.docs[doc:]]
        return found


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, a row per piece.

    A document is the ids ``tokenizer`` gives its text, without special
    tokens, then ``end_id``. A piece is ``length`` of its ids from ``start``
    on, placed at ``offset`` in sequence ``sequence_id``; ``ids_crc32`` is the
    CRC-32 of the ids as little-endian 32-bit numbers. Every id lies in one
    piece. NULL and empty texts are documents of the one ``end_id``. Rows that
    repeat are packed as often as they come, and rows without an id like any
    other. Other columns are not read. An empty table gives no pieces.

    Each partition is packed on its own and leaves one sequence part-filled.
    ``tokenizer`` is the path of a tokenizer file that every executor has.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(batches, word_encoder(tokenizer), Packer(size, TaskContext.get().partitionId() << 33), end_id)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, {PIECE}")


def packed(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, packer: Packer, end_id: int) -> Iterator[pa.RecordBatch]:
    """The pieces of all documents (``doc_id, text``) in ``batches``."""
    kind = None
    for batch in batches:
        kind = batch.column("doc_id").type
        for start, end in text_slices(batch, "text"):
            held = batch.slice(start, end - start)
            for first, last in text_slices(held, "text", TEXT_AT_ONCE):
                part = held.slice(first, last - first)
                ids, ends = encoder.encode(part.column("text"), end_id)
                stops = np.flatnonzero(encoder.ends_sentence[ids]) + 1
                packer.add(part.column("doc_id").to_pylist(), ids, ends, stops)
            # Cuts are chosen over more text than is encoded at once, so that they are better.
            yield _as_batch(packer.pieces(final=False), kind)
    if kind is not None:
        yield _as_batch(packer.pieces(final=True), kind)


def _as_batch(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*pieces)) or [()] * 7
    names = ["doc_id", *(c.split()[0] for c in PIECE.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])], names)
