"""Remove passages that occur more than once in the corpus, wherever they start.

A passage repeats if a window of ``WINDOW`` words starts elsewhere too. Every
window belongs to its anchor, the run of ``ANCHOR`` words in it with the
smallest hash, so equal windows have equal anchors. That deals the corpus out:

1. One pass lists each document's stretches, the runs of windows with one anchor,
   by their hashes. A stretch that occurs twice as a whole is repeated
   throughout, and one whose anchor occurs once isn't repeated at all.
2. Only anchors with different stretches are left to search. One copy of each
   stretch goes to a shard by its anchor.
3. Each shard builds a compressed FM-index (:mod:`freshviews.llm.fm_index`) over
   its stretches and finds what occurs twice.
4. The found words are cut from their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from freshviews.llm.fm_index import FMIndex
from freshviews.llm.store import stored
from freshviews.llm.words import Chunk, chunks, find_words, flat, range_hashes, windows

WINDOW = 35
#: Words of an anchor. A window has WINDOW - ANCHOR + 1 of them, and a stretch that many windows at most: under 64 words.
ANCHOR = 8
#: Words that one index holds at least before the next one begins.
INDEX_WORDS = 300_000
#: Size of the bitmap of anchors to search, 16 MB, and of the parts in which it is made.
SLOT_BITS, PART_BITS = 27, 8


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each position the first index of the smallest of the ``width`` values from there."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        a, b = best[:-step], best[step:]
        best = np.where(values[b] < values[a], b, a)
        size += step
    return best


def _runs(chunk: Chunk) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first word in the row, number of words, the anchor's hash and that of all words."""
    words = find_words(chunk)
    at, hashes = windows(words, ANCHOR)
    anchors = np.full(len(words.start), np.iinfo(np.uint64).max, np.uint64)
    anchors[at] = hashes
    row = words.row
    best = _first_smallest(anchors, WINDOW - ANCHOR + 1) if len(anchors) >= WINDOW else np.zeros(0, np.int64)
    start = np.flatnonzero(np.arange(len(best)) + WINDOW <= words.first[1:][row[: len(best)]])
    best = best[start]  # an anchor's place belongs to one row, so a run never crosses rows
    edges = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]])) if len(best) else start
    first = start[edges]
    length = np.diff(np.append(edges, len(best))) + WINDOW - 1
    return row[first], first - words.first[row[first]], length, anchors[best[edges]], range_hashes(words.hash, first, first + length)


def _stretches():
    @arrow_udf("array<struct<anchor: long, stretch: long, first: int, length: int>>")
    def listed(texts: pa.Array) -> pa.Array:
        """The runs of each text by their hashes."""
        parts = [(row + chunk.first_row, *rest) for chunk in chunks(texts) for row, *rest in [_runs(chunk)]]
        row, first, length, anchor, stretch = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 5
        runs = pa.StructArray.from_arrays(
            [pa.array(anchor.astype(np.uint64).view(np.int64)), pa.array(stretch.astype(np.uint64).view(np.int64)), pa.array(first, pa.int32()), pa.array(length, pa.int32())],
            ["anchor", "stretch", "first", "length"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), runs)

    return listed


def _slots(anchors: DataFrame):
    """A bitmap of the ``anchor`` hashes, of one size whatever the table has; no hash itself reaches the driver."""
    bits = SLOT_BITS - PART_BITS

    def marked(rows: pa.Table) -> pa.Table:
        slots = np.zeros(1 << bits, bool)
        slots[rows["anchor"].to_numpy().view(np.uint64) << np.uint64(PART_BITS) >> np.uint64(64 - bits)] = True
        return pa.table({"part": rows["part"][:1], "slots": pa.array([np.packbits(slots).tobytes()], pa.binary())})

    part = F.shiftrightunsigned("anchor", 64 - PART_BITS).cast("int")
    parts = anchors.select("anchor", part.alias("part")).groupBy("part").applyInArrow(marked, "part int, slots binary").toArrow()
    bitmap = np.zeros((1 << PART_BITS, 1 << (bits - 3)), np.uint8)
    for i, slots in zip(parts["part"].to_pylist(), parts["slots"], strict=True):
        bitmap[i] = np.frombuffer(slots.as_buffer(), np.uint8)
    return anchors.sparkSession.sparkContext.broadcast(bitmap.tobytes())


def _words_to_search(shared):
    """The words of the stretches whose anchor is in the bitmap, joined by one space."""

    @arrow_udf("array<struct<anchor: long, stretch: long, words: binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        bitmap = np.frombuffer(shared.value, np.uint8)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for chunk in chunks(texts):
            row, first, length, anchor, stretch = _runs(chunk)
            slot = anchor >> np.uint64(64 - SLOT_BITS)
            hit = np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1)
            for own in np.split(hit, np.flatnonzero(np.diff(row[hit])) + 1) if len(hit) else []:
                at = chunk.first_row + int(row[own[0]])
                words = texts[at].as_py().split()
                out[at] = [{"anchor": x, "stretch": y, "words": b" ".join(words[a : a + n])} for a, n, x, y in zip(
                    first[own].tolist(), length[own].tolist(), anchor[own].view(np.int64).tolist(), stretch[own].view(np.int64).tolist(), strict=True)]
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("stretch", pa.int64()), ("words", pa.binary())])))

    return cut


def repeated_words(stretches: pa.Array) -> np.ndarray:
    """For each stretch a bitmap of its words that lie in a window which occurs twice among all stretches."""
    data, offsets = flat(stretches)
    words = find_words(Chunk(0, data[offsets[0] : offsets[-1]], offsets - offsets[0]))
    symbols = np.unique(words.hash, return_inverse=True)[1] + 1
    row = words.row
    text = np.zeros(len(symbols) + len(stretches), np.int64)
    place = np.arange(len(symbols)) + row  # a separator follows each stretch
    text[place] = symbols
    first = words.first + np.arange(len(words.first))
    covered = FMIndex(text).repeated(first[:-1], first[1:] - 1, WINDOW)[place]
    bits = np.where(covered, np.uint64(1) << (np.arange(len(symbols)) - words.first[row]).astype(np.uint64), np.uint64(0))
    sums = np.zeros(len(bits) + 1, np.uint64)
    np.cumsum(bits, out=sums[1:])
    return np.diff(sums[words.first]).view(np.int64)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index a task's stretches, sorted by anchor, in portions that hold all stretches of their anchors."""
    waiting: list[pa.RecordBatch] = []
    held = 0

    def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        stretches = pa.concat_arrays(table["words"].chunks)
        bits = repeated_words(stretches)
        hit = np.flatnonzero(bits)
        return pa.RecordBatch.from_arrays(
            [pa.array(table["anchor"].to_numpy()[hit]), pa.array(table["stretch"].to_numpy()[hit]), pa.array(bits[hit])],
            ["anchor", "stretch", "covered"])

    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch["anchor"].to_numpy()
        if held >= INDEX_WORDS:
            start = int(np.searchsorted(anchor, waiting[-1]["anchor"][-1].as_py(), "right"))
            waiting.append(batch.slice(0, start))
            if start < len(anchor):
                yield found(waiting)
                waiting, held, batch = [], 0, batch.slice(start)
            else:
                continue
        waiting.append(batch)
        held += batch.num_rows * WINDOW
    if waiting:
        yield found(waiting)


def _removal():
    @arrow_udf("struct<n_words: long, n_removed: long, text: binary, sha256: string>")
    def removed(texts: pa.Array, found: pa.Array) -> pa.Array:
        """Number of words, those left out, and the text (where it changed) and digest of the others, from the bitmaps of a text's stretches."""
        rows = []
        for text, own in zip(texts, found, strict=True):
            left = words = (text.as_py() or b"").split()
            if own.is_valid:
                gone = np.zeros(len(words) + 64, bool)
                for r in own.as_py():
                    gone[r["first"] : r["first"] + 64] |= (r["covered"] >> np.arange(64) & 1).astype(bool)
                left = [w for w, g in zip(words, gone.tolist(), strict=False) if not g]
            kept = b" ".join(left)
            rows.append((len(words), len(words) - len(left), kept if own.is_valid else None, hashlib.sha256(kept).hexdigest()))
        n, removed, kept, digests = zip(*rows, strict=True) if rows else ((),) * 4
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
                                          ["n_words", "n_removed", "text", "sha256"])

    return removed


def drop_repeated_passages(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row of ``docs(doc_id, text)``.

    A word is removed if a window of ``WINDOW`` words of its document covers it
    and the same words also start anywhere else, in the same document too. All
    copies go. Windows are judged on the input, not on what is left.
    ``kept_sha256`` is the digest of the words left, joined by one space;
    ``with_text`` adds them as ``kept_text`` where any were removed (else null).
    Null texts have no words; repeated rows are copies of each other. An empty
    table gives no rows.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("binary").alias("text"))
    runs = stored(keyed.select("row_key", F.inline(_stretches()("text"))), "stretches")
    # A hot anchor is counted within tasks first, here and below.
    different = stored(runs.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.first("length").alias("length")), "different")
    several = different.groupBy("anchor").agg(F.count("*").alias("stretches")).where("stretches > 1").select("anchor")
    searched = keyed.select(F.inline(_words_to_search(_slots(several))("text"))).groupBy("anchor", "stretch").agg(F.first("words").alias("words"))
    found = searched.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search, "anchor long, stretch long, covered long")
    throughout = different.where("n > 1").select("anchor", "stretch", F.expr("shiftrightunsigned(-1L, 64 - length)").alias("covered"))
    covers = (runs.join(stored(found.unionByName(throughout), "found"), ["anchor", "stretch"]).groupBy("row_key")
              .agg(F.collect_set(F.struct("first", "covered")).alias("found")))
    cut = keyed.join(covers, "row_key", "left").select("doc_id", _removal()("text", "found").alias("r"))
    kept_text = F.when(F.col("r.n_removed") > 0, F.col("r.text").cast("string")).alias("kept_text")
    return cut.select("doc_id", "r.n_words", "r.n_removed", F.col("r.sha256").alias("kept_sha256"), *([kept_text] if with_text else []))
