"""Packing: every token of every document once, in order, in full sequences."""

import os
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import packing
from tallyspark.llm.word_tokens import WordEncoder
from tests.llm import rows


@pytest.fixture
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder with the tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")


def check(found, texts, tokenizer, size):
    """The pieces hold each document's ids, as the tokenizer itself gives them, once and without gaps."""
    plain = Tokenizer.from_file(tokenizer)
    ids = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert (len(part), zlib.crc32(part.tobytes()), len(ids[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == set(range(len(texts)))
    ends = {i: len(x) for i, x in enumerate(ids)}
    for parts, total in [*((p, ends[i]) for i, p in pieces.items()), *((p, None) for p in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == total if total is not None else at <= size
    return sequences


def padding(length, size):
    return 0 if length & (length - 1) == 0 else size - length


@pytest.mark.parametrize("size", [64, 4096])
def test_round_trip(spark, tokenizer, size):
    texts = [*rows.odd_texts(), "it's <|endoftext|> they'll", *(rows.prose(i, 10 + i * 7, "de") for i in range(150))]
    docs = rows.with_clashing_columns(rows.documents(spark, texts), "start", "length", "sequence_id").coalesce(1)
    sequences = check(packing.pack(docs, tokenizer, 2, size).collect(), texts, tokenizer, size)
    lengths = [sum(n for _, n in parts) for parts in sequences.values()]
    if size == 4096:
        # The last sequence has nothing to be filled with.
        assert sum(padding(n, size) for n in lengths) < size + 0.01 * sum(lengths)


def test_words_of_the_same_parts_are_encoded_once(tokenizer):
    encoder = WordEncoder(tokenizer)
    ids, ends = encoder.encode(pa.array(["Straße straße, STRAßE. (Straße)", None, "straße's"]), 2)
    plain = Tokenizer.from_file(tokenizer).encode("Straße straße, STRAßE. (Straße)", add_special_tokens=False).ids
    assert ids[: ends[0]].tolist() == [*plain, 2] and ends[1] == ends[0] + 1
    assert encoder.known.keys() == {"", "straße", ",", ".", "(", ")", "'s"}


def test_ids_are_those_of_the_tokenizer_for_any_characters(tokenizer):
    """Words of random characters up to U+017F, made up for the test."""
    pick = np.random.default_rng(5)
    words = ["".join(map(chr, pick.integers(0x21, top, size))) for top in (0x7F, 0x100, 0x180) for size in pick.integers(1, 9, 3000)]
    texts = [" ".join(words[i : i + 30]) for i in range(0, len(words), 30)]
    ids, ends = WordEncoder(tokenizer).encode(pa.array(texts), 2)
    plain = Tokenizer.from_file(tokenizer)
    for text, found in zip(texts, np.split(ids, ends)):
        assert found.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]


#: Packs 8 MB of words of random letters, made up for the test, and prints by how many MB memory grew at most.
PEAK = """
import re, sys
import numpy as np, pyarrow as pa
from tallyspark.llm import packing
from tallyspark.llm.word_tokens import word_encoder

def peak():
    return int(re.search(r"VmHWM:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

def batches():
    pick = np.random.default_rng(7)
    for _ in range(2):
        words = pick.integers(97, 123, (200, 2_500, 8), np.uint8)
        words[:, :, 7] = 32
        yield pa.record_batch({"doc_id": pa.array(range(200)), "text": pa.array([w.tobytes().decode() for w in words])})

encoder = word_encoder(sys.argv[1])
before = peak()
assert sum(b.num_rows for b in packing.packed(batches(), encoder, packing.Packer(4096, 0), 2)) >= 400
print(peak() - before)
"""


def test_memory_stays_small_when_most_words_are_new(tokenizer):
    done = subprocess.run([sys.executable, "-c", PEAK, tokenizer], capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert float(done.stdout) < 300


def test_cuts_do_not_depend_on_how_much_is_encoded_at_once(tokenizer, monkeypatch):
    texts = [rows.prose(i, 20 + i % 90) for i in range(200)]
    batch = pa.record_batch({"doc_id": pa.array(range(200)), "text": pa.array(texts)})
    pieces = lambda: pa.Table.from_batches(packing.packed(iter([batch]), WordEncoder(tokenizer), packing.Packer(64, 0), 2))
    whole = pieces()
    monkeypatch.setattr(packing, "TEXT_AT_ONCE", 2_000)
    assert pieces().equals(whole)


def test_empty_table_and_repeated_rows(spark, tokenizer):
    docs = spark.createDataFrame([(None, "a"), (1, None), (1, None)], "doc_id long, text string").coalesce(1)
    assert packing.pack(docs.limit(0), tokenizer, 2).collect() == []
    found = packing.pack(docs, tokenizer, 2).collect()
    assert [(r.doc_id, r.length, r.offset) for r in found] == [(None, 2, 0), (1, 1, 2), (1, 1, 3)]


def test_cuts_are_the_cheapest():
    """Against every choice of cuts."""
    from itertools import combinations

    pick = np.random.default_rng(3)
    for _ in range(60):
        places = np.cumsum(pick.integers(1, 5, 9))
        penalties = pick.integers(0, 4, 9)
        cost = {int(p): int(c) for p, c in zip(places, penalties)}
        last = int(places[-1])

        def total(cuts):
            spans = np.diff([0, *cuts])
            return sum(padding(int(n), 6) for n in spans) + sum(cost[c] for c in cuts) if max(spans) <= 6 else 1e9

        choices = [[*map(int, c), last] for n in range(9) for c in combinations(places[:-1], n)]
        assert total(packing.best_cuts(places, penalties, 6, final=True)) == min(map(total, choices))


def test_lengths_of_a_power_of_two_need_no_padding():
    """Documents that end at 1024, 3000 and 5000: 120 tokens of padding instead of 3192."""
    assert packing.best_cuts(np.array([1024, 3000, 5000]), np.zeros(3, int), 4096, final=True) == [1024, 5000]
