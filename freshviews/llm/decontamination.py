"""Find benchmark items inside training documents, edited copies included.

1. The corpus counts the word n-grams of the items. Rare ones become seeds, and
   so does the rarest of every short stretch of an item, so each part of a copy
   that wasn't edited can be found by. Phrases that everybody uses stay out, as
   they would bring almost every document together with almost every item.
2. A document sends only the passages around its seeds, which a join brings
   together with the items that hold the same seeds.
3. A Smith-Waterman alignment of words scores each passage against the item.

Tasks learn which n-grams matter from a bitmap of fixed size. Hash collisions
there cost a little work; the joins that follow compare full hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from freshviews.llm.store import stored
from freshviews.llm.words import ALPHANUMERIC, chunks, find_words, windows

NGRAM = 3
#: Longest part of an item that is aligned as one; longer items have overlapping parts.
PART_WORDS = 64
#: Grid on which passages are cut, and the words that they have besides on either side.
CELL, MARGIN = 64, 96
#: Share of a part's words that an alignment must keep, edits subtracted.
SIMILARITY = 0.5
#: An n-gram that occurs in the corpus so often at most is a seed wherever it is in an item.
RARE = 1000
#: Neighbouring n-grams of an item of which at least the rarest is a seed.
STRETCH = 8
SLOT_BITS = 23
#: Passage and part pairs aligned at once.
PAIRS = 512


#: Characters of scripts without spaces between words: kana and Han. Each counts as a word.
UNSPACED = "([\\x{3041}-\\x{30FF}\\x{3400}-\\x{9FFF}\\x{20000}-\\x{3FFFF}])"


def _words(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), UNSPACED, "$1 ").cast("binary")


def _parts(ngram: int):
    """Overlapping parts of an item, each with its words' hashes and n-grams."""

    @arrow_udf("array<struct<part: int, words: binary, grams: array<long>>>")
    def parts(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in chunks(texts):
            words = find_words(chunk, ALPHANUMERIC)
            at, grams = windows(words, ngram)
            grams = grams.view(np.int64)
            for first, last in zip(words.first[:-1], words.first[1:], strict=True):
                rows = []
                for part, a in enumerate(range(first, max(first + 1, last - PART_WORDS // 2), PART_WORDS // 2)):
                    b = min(last, a + PART_WORDS)
                    own = grams[np.searchsorted(at, a) : np.searchsorted(at, b - ngram, "right")] if b - a >= ngram else []
                    if len(own):
                        rows.append({"part": part, "words": words.hash[a:b].astype("<u4").tobytes(), "grams": list(map(int, own))})
                out.append(rows)
        return pa.array(out, pa.list_(pa.struct([("part", pa.int32()), ("words", pa.binary()), ("grams", pa.list_(pa.int64()))])))

    return parts


def _slots(grams: DataFrame):
    """A bitmap of the hashes in ``gram``: at most 2^SLOT_BITS slots reach the driver, whatever the table's size."""
    slot = F.col("gram").bitwiseAND(F.lit((1 << SLOT_BITS) - 1)).cast("int")
    bitmap = np.zeros(1 << SLOT_BITS, bool)
    bitmap[grams.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return grams.sparkSession.sparkContext.broadcast(np.packbits(bitmap))


def _found(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = grams & np.uint64((1 << SLOT_BITS) - 1)
    return np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1)


def _occurrences(shared, ngram: int):
    """Counts the n-grams in the bitmap, once for each batch of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for chunk in chunks(batch["text"]):
                _, grams = windows(find_words(chunk, ALPHANUMERIC), ngram)
                found.append(grams[_found(shared.value, grams)])
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n, pa.int64())], ["gram", "n"])

    return counted


def _seeds(docs: DataFrame, parts: DataFrame, ngram: int) -> DataFrame:
    """``item_id, part, gram``: the n-grams by which documents are found, all of them in the corpus."""
    grams = parts.select("item_id", "part", F.posexplode("grams").alias("at", "gram"))
    n = docs.select(_words(F.col("text")).alias("text")).mapInArrow(_occurrences(_slots(grams), ngram), "gram long, n long")
    counted = stored(grams.join(n.groupBy("gram").agg(F.sum("n").alias("n")), "gram"), "counted-grams")
    stretch = ["item_id", "part", F.floor(F.col("at") / STRETCH)]
    rarest = counted.groupBy(*stretch).agg(F.min_by("gram", "n").alias("gram")).select("item_id", "part", "gram")
    return counted.where(F.col("n") <= RARE).select("item_id", "part", "gram").union(rarest).distinct()


def _passages(shared, ngram: int):
    @arrow_udf("array<struct<passage: int, words: binary, seeds: array<long>>>")
    def passages(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for chunk in chunks(texts):
            words = find_words(chunk, ALPHANUMERIC)
            at, found = windows(words, ngram)
            hits = _found(shared.value, found)
            rows: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
            row = np.searchsorted(words.first, at[hits], "right") - 1
            cell = (at[hits] - words.first[row]) // CELL
            edges = np.flatnonzero((np.diff(row) != 0) | (np.diff(cell) != 0)) + 1
            for own in np.split(np.arange(len(hits)), edges) if len(hits) else []:
                r, c = int(row[own[0]]), int(cell[own[0]])
                first, last = int(words.first[r]), int(words.first[r + 1])
                a, b = max(first, first + c * CELL - MARGIN), min(last, first + (c + 1) * CELL + MARGIN)
                rows[r].append({"passage": c, "words": words.hash[a:b].astype("<u4").tobytes(),
                                "seeds": np.unique(found[hits[own]].view(np.int64)).tolist()})
            out += rows
        return pa.array(out, pa.list_(pa.struct([("passage", pa.int32()), ("words", pa.binary()), ("seeds", pa.list_(pa.int64()))])))

    return passages


def align(passages: list[bytes], parts: list[bytes]) -> np.ndarray:
    """Best local alignment score of each passage with its part: a kept word counts 1, a changed, added or lost one -1.

    Words are 32-bit hashes. All pairs advance together, one word of the parts at a time.
    """
    width, height = (max(len(x) for x in side) // 4 for side in (passages, parts))
    text, item = np.full((len(passages), width), -2, np.int64), np.full((len(parts), height), -1, np.int64)
    for i, (a, b) in enumerate(zip(passages, parts, strict=True)):
        text[i, : len(a) // 4], item[i, : len(b) // 4] = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    column = np.arange(width + 1, dtype=np.int16)
    score = np.zeros((len(text), width + 1), np.int16)
    best = np.zeros(len(text), np.int16)
    for i in range(height):
        new = np.maximum(score - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + np.where(text == item[:, i : i + 1], 1, -1).astype(np.int16))
        score = np.maximum.accumulate(new + column, axis=1) - column  # words of the passage left out cost 1 each
        best = np.maximum(best, score.max(axis=1))
    return best


@arrow_udf(DoubleType())
def _similarity(passages: pa.Array, parts: pa.Array) -> pa.Array:
    a, b = passages.to_pylist(), parts.to_pylist()
    scores = [align(a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
    return pa.array(np.concatenate([np.zeros(0), *scores]) / np.array([max(1, len(x) // 4) for x in b]))


def _scored(docs: DataFrame, benchmark: DataFrame, similarity: float, ngram: int) -> DataFrame:
    """``doc_id, text_hash, item_id, similarity`` of every text that holds an item."""
    parts = stored(benchmark.select("item_id", F.inline(_parts(ngram)(_words(F.col("text"))))), "benchmark-parts")
    seeds = stored(_seeds(docs, parts, ngram), "seeds")
    passages = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                           F.inline(_passages(_slots(seeds), ngram)(_words(F.col("text")))))
    pairs = (passages.withColumn("gram", F.explode("seeds")).join(seeds, "gram")
             .groupBy("doc_id", "text_hash", "passage", "item_id", "part").agg(F.first("words").alias("words")))
    items = parts.select("item_id", "part", F.col("words").alias("item_words")).dropDuplicates(["item_id", "part", "item_words"])
    same = pairs["item_id"].eqNullSafe(items["item_id"]) & (pairs["part"] == items["part"])
    scored = pairs.join(items, same).select("doc_id", "text_hash", pairs["item_id"], _similarity("words", "item_words").alias("similarity"))
    return scored.where(F.col("similarity") >= similarity)


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM) -> DataFrame:
    """``doc_id, item_id, similarity`` for every document that holds a benchmark item or most of one.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; case and
    punctuation don't matter. ``similarity`` is the alignment score over the
    words of the item, or of its best part where it has more than
    ``PART_WORDS``. A copy must have ``ngram`` words in a row as in the item.
    Rows with one id, null included, are reported as one document or item. Items
    of fewer than ``ngram`` words and null or empty texts are never reported;
    neither is anything where a table is empty.
    """
    return _scored(docs, benchmark, similarity, ngram).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; other texts with the same id stay."""
    found = stored(_scored(docs, benchmark, similarity, NGRAM).select(
        F.col("doc_id").alias("__found_id"), F.col("text_hash").alias("__found_hash")).distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(found["__found_id"]) & (F.xxhash64(docs["text"]) == found["__found_hash"])
    return docs.join(found, same, "left_anti")
