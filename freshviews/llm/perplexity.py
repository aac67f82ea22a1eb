"""The character level of the language model: modified Kneser-Ney over short runs of characters.

It spells words that the word level (:mod:`freshviews.llm.word_model`) can't expect from the words before them.

Bytes fall into 32 classes (letters, space, digits, marks, and three for the
bytes of non-ASCII characters), so a run of four classes is a 20-bit number.
That bounds the model of a language at 2^20 entries however large the corpus
is, and lets every task hold it. Spark counts the runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshviews.llm.words import Chunk, chunks

ORDER, CLASS_BITS = 4, 5
CLASSES, GRAMS = 1 << CLASS_BITS, 1 << (ORDER * CLASS_BITS)
#: Languages whose tables of all runs a task holds at a time, and what the models broadcast together may hold.
TABLES = 32
MODEL_ENTRIES = TABLES * GRAMS

#: Class of each byte: a-z 0 to 25 in either case, white space 26, digits 27, marks 28, other bytes 29 to 31.
BYTE_CLASS = np.full(256, 28, np.uint32)
BYTE_CLASS[65:91] = BYTE_CLASS[97:123] = np.arange(26)
BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = 26
BYTE_CLASS[48:58] = 27
BYTE_CLASS[128:] = 29 + np.arange(128) % 3


def grams(chunk: Chunk) -> np.ndarray:
    """The run of classes that starts at each byte, packed; the last three of the chunk are left out."""
    c = BYTE_CLASS[chunk.data]
    n = max(0, len(c) - ORDER + 1)
    packed = np.zeros(n, np.uint32)
    for i in range(ORDER):
        packed = packed << np.uint32(CLASS_BITS) | c[i : i + n]
    return packed


def _inside(chunk: Chunk, n: int) -> np.ndarray:
    """Which of the chunk's runs lie within one row."""
    inside = np.ones(n, bool)
    for i in range(1, ORDER):
        at = chunk.offsets[1:-1] - i
        inside[at[(at >= 0) & (at < n)]] = False
    return inside


def _drained(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The counts as rows; the dictionary is empty afterwards."""
    while counts:
        language, total = counts.popitem()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())],
            ["language", "gram", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            if language not in counts and len(counts) == TABLES:
                yield from _drained(counts)
            total = counts.setdefault(language, np.zeros(GRAMS, np.int32))
            for chunk in chunks(batch["text"].filter(pc.equal(batch["language"], language))):
                found = grams(chunk)
                total += np.bincount(found[_inside(chunk, len(found))], minlength=GRAMS).astype(np.int32)
    yield from _drained(counts)


def _discounted(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Interpolated probabilities of the last class, given the classes before it and the model of one order less."""
    n1, n2, n3, n4 = (int((counts == i).sum()) for i in (1, 2, 3, 4))
    y = n1 / max(1, n1 + 2 * n2)
    steps = [0.0] + [float(np.clip(i - (i + 1) * y * b / a, 0.1, i)) if a else 0.5 for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    discount = np.array(steps)[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    kept = np.where(total > 0, (counts - discount) / np.maximum(total, 1), 0)
    return kept + np.where(total > 0, discount.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1) * lower


@dataclass(eq=False)
class LanguageModel:
    """Bits per class of one language: sorted hashes of the runs seen, their costs, and costs to back off to."""

    seen: np.ndarray
    cost: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    @classmethod
    def fit(cls, seen: np.ndarray, n: np.ndarray) -> LanguageModel:
        counts = np.zeros((CLASSES,) * ORDER, np.int64)
        counts.reshape(-1)[seen] = n
        levels = [counts]
        for _ in range(ORDER - 1):
            levels.append((levels[-1] > 0).sum(axis=0))  # in how many contexts a shorter run occurs
        p = np.full(CLASSES, 1 / CLASSES)
        for level in levels[:0:-1]:
            p = _discounted(level, p)
        full = _discounted(counts, p)
        total = counts.sum(axis=-1)
        # What an unseen run costs beyond the shorter one is the same for all runs of a context.
        spare = (full - p) * (counts == 0) + p * (counts == 0)
        share = np.where(total > 0, spare.sum(axis=-1) / np.maximum((p * (counts == 0)).sum(axis=-1), 1e-300), 1)
        order = np.argsort(seen)
        seen = seen[order].astype(np.int32)
        return cls(seen, -np.log2(full.reshape(-1)[seen]).astype(np.float32),
                   -np.log2(np.clip(share, 1e-12, 1)).astype(np.float32), -np.log2(p).astype(np.float32))

    @lru_cache(maxsize=1)
    def table(self) -> np.ndarray:
        """Cost of every possible run. A worker keeps only the last one: a kept table also keeps its model, long after the task."""
        table = (self.backoff[..., None] + self.lower).reshape(-1)
        table[self.seen] = self.cost
        return table

    def _sums(self, chunk: Chunk) -> np.ndarray:
        """Cost of all runs before each one, and of all."""
        found = grams(chunk)
        return np.concatenate([[0], np.cumsum(np.where(_inside(chunk, len(found)), self.table()[found], 0), dtype=np.float64)])

    def bits(self, chunk: Chunk) -> np.ndarray:
        """Mean bits per character run of each row, by spelling alone. NaN for rows of under four bytes."""
        sums = self._sums(chunk)
        ends = np.minimum(chunk.offsets, len(sums) - 1)
        n = np.maximum(np.diff(chunk.offsets) - ORDER + 1, 0)
        return np.where(n > 0, np.diff(sums[ends]) / np.maximum(n, 1), np.nan)

    def spelling(self, chunk: Chunk, ends: np.ndarray) -> np.ndarray:
        """Bits of all characters up to the one after each of ``ends``, so the difference of two words' is what the later one costs."""
        sums = self._sums(chunk)
        return sums[np.clip(ends + 2 - ORDER, 0, len(sums) - 1)]


def language_groups(sizes: dict[str, int]) -> list[list[str]]:
    """All languages, given with their bytes of text, in groups whose models fit into ``MODEL_ENTRIES`` together."""
    groups, room = [], 0
    for language, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        # A model has no more runs than its text has bytes, and two tables of all shorter runs.
        need = min(GRAMS, size) + 2 * GRAMS // CLASSES
        if need > room:
            groups.append([])
            room = MODEL_ENTRIES + TABLES * 2 * GRAMS // CLASSES
        groups[-1].append(language)
        room -= need
    return groups


def fit_models(docs: DataFrame) -> dict[str, LanguageModel]:
    """A model for each value of ``language`` in ``docs(language, text)``, counted over all documents.

    The driver receives one row per distinct run, 2^20 for each language at
    most, so the caller passes one of the :func:`language_groups` at a time.
    """
    counted = (docs.select("language", F.col("text").cast("binary").alias("text")).mapInArrow(_count, "language string, gram int, n long")
               .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    models = {}
    for language in pc.unique(counted["language"]).to_pylist():
        own = counted.filter(pc.equal(counted["language"], language))
        models[language] = LanguageModel.fit(own["gram"].to_numpy(), own["n"].to_numpy())
    return models
