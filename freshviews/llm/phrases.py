"""Phrases whose words occur together far more often than apart, by language.

Most word n-grams of a corpus are rare, and counting each of them exactly would
take more memory than the corpus. Two passes avoid that:

1. Every n-gram's hash goes to one of many hash partitions, counted within its
   task first. A partition merges these counts into a Misra-Gries summary. Its
   capacity exceeds the partition's n-grams divided by the least frequency of a
   phrase, so every n-gram that is frequent enough survives; most others don't.
   The survivors of all partitions are the bits of one bitmap of fixed size.
2. The n-grams that the bitmap lets through are counted exactly, by their text.
   Rare ones among them, from hash collisions too, fall out here.

The parts of a frequent phrase are at least as frequent, so the same table has
the counts that a phrase is compared with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshviews.llm.store import stored
from freshviews.llm.words import Chunk, chunks, find_words, mixed, range_hashes

MIN_COUNT = 10
MAX_WORDS = 3
#: Share of a phrase's occurrences, in percent, that lie in one longer phrase when it is only a part of that.
PART_PERCENT = 50
TOP = 2000
#: N-grams that one hash partition should get, and that a task holds before it passes them on; and the text it holds with them.
PARTITION_GRAMS, HELD_GRAMS = 1 << 21, 1 << 21
HELD_BYTES = 1 << 26
MAX_PARTITION_BITS = 20
#: How far a summary's capacity exceeds its n-grams divided by MIN_COUNT. More room, fewer rare survivors.
EXCESS = 4
#: Size of the bitmap of survivors, 16 MB whatever the corpus has.
SLOT_BITS = 27
#: Groups in which a language's phrases are ranked before they meet, so that none is ranked in one task.
RANKED_APART = 64

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
#: Marks and line ends that no phrase crosses.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
IN_WORD = ~BREAKS
IN_WORD[[9, 32]] = False


class Grams:
    """The n-grams of a chunk of texts: for each size their hashes, and the first byte and the end of each."""

    def __init__(self, chunk: Chunk, language: np.ndarray, max_words: int):
        self.data = LOWERED[chunk.data]
        words = find_words(Chunk(chunk.first_row, self.data, chunk.offsets), IN_WORD)
        row = words.row
        self.n_words = np.diff(words.first)
        # Breaks and rows both count up, so two words with one sum share the row and have no break between them.
        piece = np.cumsum(BREAKS[self.data])[words.start] + row if len(words.start) else row
        hashes, starts, ends, rows = [], [], [], []
        for size in range(1, max_words + 1):
            at = np.flatnonzero(piece[: len(piece) - size + 1] == piece[size - 1 :]) if len(piece) >= size else np.zeros(0, np.int64)
            hashes.append(mixed(range_hashes(words.hash, at, at + size) ^ language[row[at]]))
            starts.append(words.start[at])
            ends.append(words.end[at + size - 1])
            rows.append(row[at])
        self.hash, self.start, self.end, self.row = (np.concatenate(x) for x in (hashes, starts, ends, rows))


def _language_hashes(languages: pa.Array) -> np.ndarray:
    named = languages.dictionary_encode()
    each = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in named.dictionary.to_pylist()]
    return np.array(each, np.uint64)[named.indices.to_numpy()]


def _grams(batch: pa.RecordBatch, max_words: int) -> Iterator[tuple[Chunk, Grams]]:
    languages = _language_hashes(batch["lang"])
    for chunk in chunks(batch["text"]):
        yield chunk, Grams(chunk, languages[chunk.first_row :], max_words)


def _count_by_partition(bits: int, max_words: int):
    """Turns texts into counted hashes, one row for each hash partition whenever enough are held."""

    def rows(hashes: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(hashes, return_counts=True)
        edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(0, np.int64)
        # The partition is the hash's first bits; the summary tells its n-grams apart by the next 32.
        keys, counts = (keys << np.uint64(bits) >> np.uint64(32)).astype("<u4"), counts.astype("<u4")
        parts = [(i, k.tobytes(), c.tobytes()) for i, (k, c) in enumerate(zip(np.split(keys, edges), np.split(counts, edges), strict=True)) if len(k)]
        columns = zip(*parts, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["part", "keys", "counts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for _, grams in _grams(batch, max_words):
                waiting.append(grams.hash)
                if sum(map(len, waiting)) >= HELD_GRAMS:
                    yield rows(np.concatenate(waiting))
                    waiting = []
        if sum(map(len, waiting)):
            yield rows(np.concatenate(waiting))

    return counted


class Summary:
    """A Misra-Gries summary of weighted 32-bit keys: at most ``capacity`` counters, each too low by ``missing`` at most."""

    def __init__(self, capacity: int):
        self.capacity, self.missing = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray, missing: int = 0) -> None:
        """Add the counters of another summary, or keys counted exactly."""
        keys = np.concatenate([self.keys, keys.astype(np.uint64)])
        counts = np.concatenate([self.counts, counts.astype(np.int64)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.missing += missing
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            left = self.counts > cut
            self.keys, self.counts, self.missing = self.keys[left], self.counts[left] - cut, self.missing + cut

    def frequent(self, least: int) -> np.ndarray:
        """Every key that may have occurred ``least`` times."""
        return self.keys[self.counts + self.missing >= least]


def _survivors(bits: int, min_count: int):
    """Merges a hash partition's counts and marks the slots of those that may be frequent."""

    def merged(rows: pa.Table) -> pa.Table:
        counts = [np.frombuffer(c.as_buffer(), "<u4") for c in rows["counts"]]
        keys = [np.frombuffer(k.as_buffer(), "<u4") for k in rows["keys"]]
        summary = Summary(EXCESS * sum(int(c.sum()) for c in counts) // min_count + 1)
        held = 0
        for i in range(len(keys)):
            if sum(map(len, keys[held : i + 1])) >= summary.capacity or i + 1 == len(keys):
                summary.merge(np.concatenate(keys[held : i + 1]), np.concatenate(counts[held : i + 1]))
                held = i + 1
        slots = np.zeros(1 << (SLOT_BITS - bits), bool)
        slots[summary.frequent(min_count) >> np.uint64(32 - SLOT_BITS + bits)] = True
        return pa.table({"part": rows["part"][:1], "slots": pa.array([np.packbits(slots).tobytes()], pa.binary())})

    return merged


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts ``data[start:end]`` as one column."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    flat = data[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)]).cast(pa.binary())


def _count_survivors(shared, max_words: int):
    """Counts the n-grams that the bitmap lets through, by text, and under an empty text all words of each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, np.uint8)
        waiting: list[tuple[np.ndarray, ...]] = []
        names: list[str] = []
        held, size = 0, 0

        def rows() -> pa.RecordBatch:
            data, hashes, start, end, lang = (np.concatenate(x) for x in zip(*waiting, strict=True))
            _, first, n = np.unique(hashes, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(names).take(pa.array(lang[first])), _slices(data, start[first].astype(np.int64), end[first].astype(np.int64)), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

        for batch in batches:
            named = batch["lang"].dictionary_encode()
            base = len(names)
            language = named.indices.to_numpy() + np.int32(base)
            names += named.dictionary.to_pylist()
            total = np.zeros(len(named.dictionary), np.int64)
            for chunk, grams in _grams(batch, max_words):
                own = language[chunk.first_row : chunk.first_row + len(grams.n_words)]
                np.add.at(total, own - base, grams.n_words)
                slot = grams.hash >> np.uint64(64 - SLOT_BITS)
                hit = np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1)
                start, end = ((at[hit] + size).astype(np.uint32) for at in (grams.start, grams.end))
                waiting.append((grams.data, grams.hash[hit], start, end, own[grams.row[hit]]))
                held, size = held + len(hit), size + len(grams.data)
                if held >= HELD_GRAMS or size >= HELD_BYTES:
                    yield rows()
                    waiting, held, size = [], 0, 0
            yield pa.RecordBatch.from_arrays([named.dictionary, pa.array([b""] * len(total), pa.binary()), pa.array(total)], ["lang", "phrase", "n"])
        if held:
            yield rows()

    return counted


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, phrase, words, n``: every phrase of up to ``max_words`` words that occurs at least ``min_count`` times.

    A row with no words has the number of all words of its language. Phrases are
    in lower case (A to Z only), their words joined by one space.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    grams = size * max_words // 6  # a word and its space are about six bytes
    bits = min(MAX_PARTITION_BITS, (grams // PARTITION_GRAMS).bit_length())
    counted = texts.mapInArrow(_count_by_partition(bits, max_words), "part int, keys binary, counts binary")
    parts = counted.groupBy("part").applyInArrow(_survivors(bits, min_count), "part int, slots binary").toArrow()
    bitmap = np.zeros((1 << bits, 1 << (SLOT_BITS - bits - 3)), np.uint8)
    for part, slots in zip(parts["part"].to_pylist(), parts["slots"], strict=True):
        bitmap[part] = np.frombuffer(slots.as_buffer(), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.tobytes())
    found = texts.mapInArrow(_count_survivors(shared, max_words), "lang string, phrase binary, n long")
    phrase = F.regexp_replace(F.col("phrase").cast("string"), "[ \t]+", " ")
    total = found.groupBy("lang", phrase.alias("phrase")).agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return total.select("lang", "phrase", words.alias("words"), "n").where((F.col("words") == 0) | (F.col("n") >= min_count))


def _joined(phrase: str, first: str, length: str) -> str:
    return f"array_join(slice(split({phrase}, ' '), {first}, {length}), ' ')"


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, part_percent: int = PART_PERCENT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two words or more whose parts rarely occur without each other.

    Returns ``lang, rank, phrase, a, l, r, n, score``. ``a`` is the phrase's count
    and ``n`` that of all words of its language. Cut in two, its parts occur ``l``
    and ``r`` times; the cut with the lowest ``score``, a million times a²/(l·r)
    rounded down, counts. A phrase is left out if a longer one holds
    ``part_percent`` percent of its occurrences. Phrases don't cross marks or
    line ends. Null languages are ``und``, null and empty texts have no phrases,
    repeated rows count each time. An empty table gives no rows.
    """
    counts = stored(count_phrases(docs, min_count, max_words), "phrases")
    known = counts.where("words > 0")
    phrases = known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(_joined("phrase", "1", "k")).alias("head"), F.expr(_joined("phrase", "k + 1", "words - k")).alias("tail"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]))
    exact = "(1000000BD * cast(a AS decimal(14, 0)) * cast(a AS decimal(14, 0))) div (cast(l AS decimal(14, 0)) * cast(r AS decimal(14, 0)))"
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("c"))
              .select("lang", "phrase", "a", "c.l", "c.r", "c.score"))
    spans = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), i -> " + _joined("phrase", "i", "size") + ")))")
    longer = (phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    whole = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < part_percent * F.col("a"), F.lit(True)))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(*order)
    best = whole.withColumn("place", F.row_number().over(apart)).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
