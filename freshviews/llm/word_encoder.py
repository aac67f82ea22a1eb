"""Token ids of whole columns of texts, with each different word tokenized about once.

A corpus repeats its words, and a tokenizer's pre-tokenizer never looks across
certain places in a text. Texts are cut at those places with array operations;
the ids of each piece come from a table that a worker keeps, and only pieces
that it doesn't know go to the tokenizer. The ids equal those of whole texts.

Two kinds of tokenizers are cut this way: byte-level ones, where a space belongs
to the word after it, and those that lower the case and drop white space. Texts
of any other kind, and texts that hold one of the added tokens, are tokenized
whole.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from freshviews.llm.words import chunks, range_hashes

#: Slots of a worker's table of known pieces, and the ids that it holds before it starts anew.
SLOT_BITS = 22
STORED_IDS = 1 << 24

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
GRAPHIC = np.zeros(256, bool)
GRAPHIC[33:127] = True
#: ASCII marks that end a run of letters whatever follows. An apostrophe can belong to both sides.
MARK = GRAPHIC & ~LETTER
MARK[[39, *range(48, 58)]] = False
#: First bytes of characters that are certainly no white space.
NO_SPACE = GRAPHIC.copy()
NO_SPACE[0xC3:0xF5] = True
NO_SPACE[[0xE1, 0xE2, 0xE3]] = False

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
LOWERED[9:14] = 32


def _drops_space(rules: dict) -> bool:
    """Whether the tokenizer lowers the case, drops white space and keeps letters and marks apart."""
    steps = (rules["normalizer"] or {}).get("normalizers", [])
    split = ((rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
    return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": "\\s+"}
            and split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]
            and split["pattern"]["Regex"].endswith("|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"))


def _opens_with_space(rules: dict) -> bool:
    split = rules["pre_tokenizer"] or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not rules["normalizer"])


class WordEncoder:
    """A tokenizer with a table of the pieces that it has seen."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.lowered = _drops_space(rules)
        self.by_word = self.lowered or _opens_with_space(rules)
        self.added = [t["content"].encode() for t in rules["added_tokens"]]
        self.store = np.zeros(STORED_IDS, np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.used = 0
        self.hash = np.zeros(1 << SLOT_BITS, np.uint64)
        self.first = np.zeros(1 << SLOT_BITS, np.uint32)
        self.length = np.zeros(1 << SLOT_BITS, np.uint32)

    def _tokenize(self, texts: list[str]) -> list[array]:
        return [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start: rows, words with the space before them, and marks after a letter."""
        cut = np.zeros(len(data) + 2, bool)
        space = data == 32
        cut[: len(data) - 1] = space[:-1] & NO_SPACE[data[1:]]
        cut[1 : len(data)] |= LETTER[data[:-1]] & MARK[data[1:]]
        if not self.lowered:  # a single line end is a piece of its own
            cut[2 : len(data)] |= GRAPHIC[data[:-2]] & (data[1:-1] == 10) & GRAPHIC[data[2:]]
        cut[offsets[:-1]] = True
        cut[len(data) :] = False
        return np.flatnonzero(cut)

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize pieces and store their ids, those with a free slot for good: first id and number of ids of each."""
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        free = self.hash[slot] == 0
        free[np.setdiff1d(np.arange(len(slot)), np.unique(slot, return_index=True)[1])] = False
        order = np.argsort(~free, kind="stable")
        text = data.tobytes()
        ids = self._tokenize([text[a:b].decode("utf-8", "replace") for a, b in zip(start[order].tolist(), end[order].tolist(), strict=True)])
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        total, kept = int(lengths.sum()), int(free.sum())
        if self.used + total > len(self.store):
            self.store = np.concatenate([self.store[: self.used], np.zeros(total, np.uint32)])
        self.store[self.used : self.used + total] = np.frombuffer(b"".join(ids), np.uint32)
        first = np.empty(len(ids), np.int64)
        length = np.empty(len(ids), np.int64)
        first[order] = self.used + np.cumsum(lengths) - lengths
        length[order] = lengths
        slot = slot[free]
        self.hash[slot], self.first[slot], self.length[slot] = hashes[free], first[free], length[free]
        self.used += int(lengths[:kept].sum())
        return first, length

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.used > STORED_IDS // 2:
            self._forget()
        start = self._cuts(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = np.maximum(range_hashes(data, start, end), np.uint64(1))
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        first, length = self.first[slot].astype(np.int64), self.length[slot].astype(np.int64)
        new = np.flatnonzero(self.hash[slot] != hashes)
        if len(new):
            different, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            f, n = self._learn(data, start[new[at]], end[new[at]], different)
            first[new], length[new] = f[which], n[which]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.store[np.repeat(first - before[:-1], length) + np.arange(before[-1])]
        return ids, before[np.searchsorted(start, offsets)]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of whole rows: the ids of all their texts, and where each text's ids start and end."""
        for chunk in chunks(texts):
            data = LOWERED[chunk.data] if self.lowered else chunk.data
            content = data.tobytes()
            if not len(data):
                yield np.zeros(0, np.uint32), np.zeros(len(chunk.offsets), np.int64)
            elif self.by_word and not any(t in content for t in self.added):
                yield self._encode_pieces(data, chunk.offsets)
            else:
                whole = chunk.data.tobytes()
                edges = chunk.offsets.tolist()
                ids = self._tokenize([whole[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)])
                yield (np.frombuffer(b"".join(ids), np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in ids])]))


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer's JSON text; later tasks of the worker find its table filled."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    return WordEncoder(definition)


def load_definition(path: str) -> tuple[str, int]:
    """The tokenizer's JSON text, small enough to travel with each task, and its vocabulary size."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return definition, Tokenizer.from_str(definition).get_vocab_size()
