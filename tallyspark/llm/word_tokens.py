"""Token ids of many texts at once, for tokenizers that drop white space.

Such a tokenizer encodes each white-space-separated word on its own, and
within it each run of letters, digit or run of other characters. Many words
differ only by a capital or a comma, so each distinct part is encoded once and
its ids are reused wherever it stands.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: Word parts whose ids are remembered (some 200 bytes each); longer ones are not.
REMEMBERED, LONGEST = 200_000, 40
#: In words without these, lower-casing and composition treat characters one by one, and no special token stands.
SPECIAL = r"[^\x21-\x7E\x{A1}-\x{FF}]|<\|"


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and process."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts with a lower-casing word-end BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.part = steps[0]["pattern"]["Regex"]
        # For parts that are in lower case and split already.
        self.by_part = Tokenizer.from_file(path)
        self.by_part.normalizer = normalizers.Sequence([])
        self.by_part.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), self.tokenizer.pre_tokenizer[1]])
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        with_end = lambda *ends: np.isin(np.arange(max(vocabulary.values()) + 1), [i for token, i in vocabulary.items() if token.endswith(ends)])
        self.ends_part, self.ends_sentence = with_end("</w>"), with_end(".</w>", "!</w>", "?</w>")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, ``end_id`` after each text, and where each text ends."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        ids, sizes = self._words(words.dictionary)
        after = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        order = np.insert(words.indices.to_numpy(), after, len(sizes))
        found, stops = _in_order(np.append(ids, np.uint32(end_id)), np.append(sizes, 1), order)
        return found, stops[after + np.arange(len(after))]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one word after another, and how many each has."""
        special = pc.match_substring_regex(words, SPECIAL)
        # A word with special characters stays whole.
        spaced = pc.if_else(special, words, pc.replace_substring_regex(pc.utf8_lower(words), self.part, r"\0 "))
        split = pc.split_pattern(spaced, " ")
        parts = split.flatten().dictionary_encode()
        encoded = self._parts(parts.dictionary)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids, stops = _in_order(np.frombuffer(b"".join(encoded), "<u4"), sizes, parts.indices.to_numpy())
        return ids, np.diff(np.append(0, stops)[split.offsets.to_numpy()])

    def _parts(self, parts: pa.Array) -> list[bytes]:
        """The ids of each part as little-endian 32-bit numbers."""
        names = parts.to_numpy(zero_copy_only=False).tolist()
        found = [*map(self.known.get, names)]
        new = np.array([ids is None for ids in found], bool)
        special = pc.match_substring_regex(parts, SPECIAL).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(new & special).tolist():
            found[i] = np.array(self.tokenizer.encode(names[i], add_special_tokens=False).ids, "<u4").tobytes()
            self._remember(names[i], found[i])
        plain = np.flatnonzero(new & ~special).tolist()
        # One call for all, as calls cost more than parts do. A part's last token is marked as such.
        ids = np.array(self.by_part.encode_batch_fast([" ".join([names[i] for i in plain])], add_special_tokens=False)[0].ids, "<u4")
        bounds = [0, *(4 * np.flatnonzero(self.ends_part[ids]) + 4).tolist()]
        raw = ids.tobytes()
        for i, start, stop in zip(plain, bounds[:-1], bounds[1:], strict=True):
            found[i] = raw[start:stop]
            self._remember(names[i], found[i])
        return found

    def _remember(self, part: str, ids: bytes) -> None:
        if len(self.known) >= REMEMBERED:
            self.known = {"": b""}
        if len(part) <= LONGEST:
            self.known[part] = ids


def _in_order(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items numbered in ``order``, one after another, and where each ends; ``ids`` holds all items, ``sizes`` long."""
    lengths = sizes[order]
    stops = np.cumsum(lengths)
    source = np.repeat((np.cumsum(sizes) - sizes)[order] - (stops - lengths), lengths)
    source += np.arange(len(source))
    return ids[source], stops
