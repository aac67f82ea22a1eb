"""What a text's word order saves over its spelling: the word level of the language model.

A word's probability is interpolated with discounting, as in Kneser-Ney: from
how often it follows the words before it, and from its spelling by the model of
characters (:mod:`freshviews.llm.perplexity`), so no word is unknown. Every
occurrence is judged by all others, itself left out; otherwise whatever occurs
once would look expected.

The counts grow with the corpus and are never in one place. Each occurrence goes
to the partition of its context, which counts and weighs all that meet there and
returns one sum for each text. Contexts take turns, so that only a part of all
occurrences is on disk at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshviews.llm.store import stored_without_shuffles
from freshviews.llm.words import chunks, find_words, range_hashes

DISCOUNT = 0.75
#: A context is one word. Words of few bytes say little and are everywhere, so a context that starts with one reaches further back.
SHORT_WORD, MAX_CONTEXT = 4, 3
#: Occurrences that a partition should get, and that a task holds before it passes them on.
PARTITION_PLACES, HELD_PLACES = 1 << 21, 1 << 20
#: Pairs that are counted apart before their counts are merged.
MERGED_PAIRS = 1 << 20
MAX_PARTITION_BITS = 16
#: Each turn reads all texts and passes on the places of its share of the contexts.
TURNS = 2
#: Steps of a bit in which the costs of spelling are passed on, and in which savings are added up.
SPELLING_STEPS, SAVING_STEPS = 2, 16

#: A word's place: 32 bits of its context and 16 of the word, what spelling it costs, and its text.
PLACE = np.dtype([("pair", "<u8"), ("spelling", "u1"), ("row", "<u4")])
DEALT = "part int, chunk long, texts binary, n int, places binary"


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: pa.Scalar, kind, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data.as_buffer(), n * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(n)


def _places(chunk, model, language: str) -> np.ndarray:
    """The place of every word that has a word before it, in order; the pair starts with 16 bits more that choose its partition."""
    words = find_words(chunk)
    row = words.row
    first = words.first[row]
    at = np.flatnonzero(np.arange(len(row)) > first)
    start = at - 1
    for _ in range(MAX_CONTEXT - 1):
        # Only a context that has just grown, or is new, can start with a short word.
        start = start - ((words.end[start] - words.start[start] <= SHORT_WORD) & (start > first[at]))
    seed = np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))
    spelled = model.spelling(chunk, words.end)
    found = np.zeros(len(at), PLACE)
    context = range_hashes(words.hash, start, at) ^ seed
    found["pair"] = context >> np.uint64(16) << np.uint64(16) | words.hash[at] >> np.uint64(48)
    found["row"] = row[at]
    found["spelling"] = np.clip(np.round((spelled[at] - spelled[at - 1]) * SPELLING_STEPS), 0, 255)
    return found


def _deal(models, bits: int, turn: int, turns: int):
    """Turns texts into their words' places of one turn, one row for each partition whenever enough are held."""

    def rows(held: list[tuple]) -> pa.RecordBatch:
        places, texts = (np.concatenate(x) for x in zip(*held, strict=True))
        used, row = np.unique(places["row"], return_inverse=True)
        texts = texts[used].tobytes()
        chunk = int.from_bytes(hashlib.blake2b(texts, digest_size=8).digest(), "little", signed=True)
        places["row"] = row
        places = places[np.argsort(places["pair"], kind="stable")]
        part = (places["pair"] >> np.uint64(48)).astype(np.int64) >> (MAX_PARTITION_BITS - bits)
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        # Sorted pairs are passed on as differences, which take less room; those of a repeated pair are zero.
        starts = places["pair"][edges[:-1]]
        places["pair"][1:] = np.diff(places["pair"])
        places["pair"][edges[:-1]] = starts
        out = [(int(part[a]), chunk, None if a else texts, int(b - a), _packed(places[a:b])) for a, b in zip(edges, edges[1:])]
        columns = zip(*out, strict=True)
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [f.split()[0] for f in DEALT.split(", ")])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        n_texts = size = 0
        for batch in batches:
            languages = np.array(batch["language"].to_pylist(), object)
            keys = batch["text_key"].to_numpy()
            for language in sorted(set(languages)):
                own = np.flatnonzero(languages == language)
                if language not in models.value:
                    continue
                for chunk in chunks(batch["text"].take(pa.array(own))):
                    places = _places(chunk, models.value[language], language)
                    places = places[(places["pair"] >> np.uint64(16)) % np.uint64(turns) == turn]
                    texts = keys[own[chunk.first_row : chunk.first_row + len(chunk.offsets) - 1]]
                    places["row"] += n_texts
                    held.append((places, texts))
                    n_texts, size = n_texts + len(texts), size + len(places)
                    if size >= HELD_PLACES:
                        yield rows(held)
                        held, n_texts, size = [], 0, 0
        if size:
            yield rows(held)

    return dealt


@dataclass
class PairCounts:
    """How often each pair of a context and a word occurs, and of each context how often and with how many words.

    A pair is the context's number and the last 16 bits the word's.
    """

    pairs: np.ndarray
    n: np.ndarray
    context: np.ndarray
    total: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, sorted_pairs: Iterable[np.ndarray]) -> PairCounts:
        """Count arrays of sorted pairs. What is held grows with the different pairs, not with how often they occur."""
        held, size, room = [], 0, MERGED_PAIRS
        for pairs in sorted_pairs:
            first = _firsts(pairs)
            held.append((pairs[first], np.diff(first, append=len(pairs))))
            size += len(first)
            if size > room:
                held = [_merged(held)]
                size = len(held[0][0])
                room = size + max(size, MERGED_PAIRS)
        pairs, n = _merged(held)
        first = _firsts(pairs >> np.uint64(16))
        kinds = np.diff(first, append=len(pairs))
        return cls(pairs, n, np.repeat(np.arange(len(first), dtype=np.int32), kinds), np.add.reduceat(n, first), kinds)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs in order, each once, with the sum of its counts."""
    if len(counts) == 1:
        return counts[0]
    pairs, n = (np.concatenate(x) for x in zip(*counts, strict=True))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = _firsts(pairs)
    return pairs[first], np.add.reduceat(n[order], first)


def savings(pair: np.ndarray, spelling: np.ndarray, counts: PairCounts | None = None) -> np.ndarray:
    """Bits that each occurrence's context saves over its spelling, given all occurrences of these contexts.

    ``counts`` has all occurrences; without it, those given are all.
    """
    counts = counts or PairCounts.of([np.sort(pair)])
    at = np.searchsorted(counts.pairs, pair)
    others = counts.n[at] - 1
    context = counts.context[at]
    total = counts.total[context] - 1
    kinds = counts.kinds[context] - (others == 0)
    base = np.exp2(-spelling)
    seen = np.maximum(total, 1)
    p = np.maximum(others - DISCOUNT, 0) / seen + DISCOUNT * kinds / seen * base
    return np.where(total > 0, np.log2(np.maximum(p, 1e-300)) + spelling, 0)


def _weigh(rows: pa.Table) -> pa.Table:
    """For each chunk of texts, what the places of one partition save in each text.

    The places are unpacked twice, a row at a time: to count them and to weigh them.
    """

    def unpacked() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for packed, n in zip(rows["places"], rows["n"].to_pylist(), strict=True):
            places = _unpacked(packed, PLACE, n)
            yield places, np.cumsum(places["pair"], dtype=np.uint64)

    counts = PairCounts.of(pair for _, pair in unpacked())
    lengths, sums = [], []
    for places, pair in unpacked():
        saved = np.round(savings(pair, places["spelling"] / SPELLING_STEPS, counts) * SAVING_STEPS)
        total = np.bincount(places["row"], saved).astype("<i4")
        lengths.append(len(total))
        sums.append(_packed(total))
    return pa.table({"chunk": rows["chunk"], "texts": rows["texts"], "n": pa.array(lengths, pa.int32()), "sums": pa.array(sums, pa.binary())})


def _add_up(rows: pa.Table) -> pa.Table:
    texts = [np.frombuffer(t.as_buffer(), "<i8") for t in rows["texts"] if t.is_valid]
    total = np.zeros(len(texts[0]))
    for packed, n in zip(rows["sums"], rows["n"].to_pylist(), strict=True):
        total[:n] += _unpacked(packed, "<i4", n)
    # Equal chunks share their number, and each adds the same.
    return pa.table({"text_key": texts[0], "saved": total / len(texts) / SAVING_STEPS})


def saved_bits(docs: DataFrame, models, size: int) -> DataFrame:
    """``text_key, saved``: the bits that word order saves in each text of ``docs(text_key, language, text)`` with two words or more.

    ``models`` is a broadcast dictionary of character models by language, and
    ``size`` the bytes of all texts.
    """
    bits = min(MAX_PARTITION_BITS, (size // 6 // TURNS // PARTITION_PLACES).bit_length())  # a word and its space are about six bytes
    texts = docs.select("text_key", "language", F.col("text").cast("binary").alias("text"))
    saved = None
    for turn in range(TURNS):
        weighed = texts.mapInArrow(_deal(models, bits, turn, TURNS), DEALT).groupBy("part").applyInArrow(
            _weigh, "chunk long, texts binary, n int, sums binary")
        added = weighed.groupBy("chunk").applyInArrow(_add_up, "text_key long, saved double")
        part = stored_without_shuffles(added.groupBy("text_key").agg(F.max("saved").alias("saved")), "saved-bits")
        saved = part if saved is None else saved.union(part)
    return saved.groupBy("text_key").agg(F.sum("saved").alias("saved"))
