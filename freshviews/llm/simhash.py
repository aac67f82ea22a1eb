"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in at most ``max_bits`` of 64 bits agree on at least
one of ``max_bits + 1`` blocks of bits, so equal blocks bring candidates
together (``_buckets``). Within a bucket, fingerprints are sorted by Gray rank,
which puts shared bit patterns side by side: each pattern is one node of a
hierarchy, and a search adds up the differences on its way down and drops a
node, with everything below it, as soon as they exceed the limit.

Copies collapse to one fingerprint before any comparison, and a bucket reports
one link per member to its component there, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from freshviews.llm.components import connected_components
from freshviews.llm.store import keep_rows, stored
from freshviews.llm.words import flat

#: Bits of the four blocks, one of which two linked fingerprints share.
BLOCK = 16
#: Candidate pairs that a search holds at a time.
FRONTIER = 1 << 20
#: A bucket with more fingerprints is split by a second block.
BUCKET_ROWS = 20_000


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # for bytes: A-Z only, and the six ASCII spaces
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist(), strict=True)),
        np.uint64, last + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of the whole text as a long; its bits are those set in over half the shingles' XXH64 hashes."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        data, offsets = flat(texts)
        data = data.tobytes()
        found = (_fingerprint(data[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return simhash(text.cast("binary"))


def gray_rank(code: Column) -> Column:
    """Position of ``code`` in the Gray sequence: codes with a common prefix are neighbours, one bit apart where possible."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class GrayIndex:
    """Hierarchy over fingerprints sorted by group and Gray rank.

    The top nodes are the groups. Below them each level fixes the next
    ``BLOCK`` bits; a node is one shared pattern and covers a run of rows.
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        self.codes = codes
        new = np.concatenate([[True], groups[1:] != groups[:-1]]) if len(codes) else np.zeros(0, bool)
        self.group = np.cumsum(new) - 1
        self.levels = [np.flatnonzero(new)]
        for shift in range(64 - BLOCK, -1, -BLOCK):
            prefix = codes >> np.uint64(shift)
            new = new | np.concatenate([[True], prefix[1:] != prefix[:-1]])
            self.levels.append(np.flatnonzero(new))

    def later_neighbours(self, rows: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of each given row and every later row of its group within ``max_bits``."""
        query, node = rows, self.group[rows]
        bits = np.zeros(len(rows), np.int64)
        for depth, shift in enumerate(range(64 - BLOCK, -1, -BLOCK)):
            above, below = self.levels[depth], self.levels[depth + 1]
            first = np.searchsorted(below, above)
            stop = np.append(first[1:], len(below))
            count = stop[node] - first[node]
            query, bits = np.repeat(query, count), np.repeat(bits, count)
            node = np.repeat(first[node] - np.cumsum(count) + count, count) + np.arange(len(query))
            differ = (self.codes[below[node]] ^ self.codes[query]) >> np.uint64(shift) & np.uint64((1 << BLOCK) - 1)
            bits = bits + np.bitwise_count(differ)
            keep = (bits <= max_bits) & (np.append(below[1:], len(self.codes))[node] > query + 1)
            query, node, bits = query[keep], node[keep], bits[keep]
        return query, node  # the lowest nodes are single rows: a group has each fingerprint once


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row of its component under the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _links(groups: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint that has neighbours in its group, with the first one of its component there."""
    index = GrayIndex(groups, codes)
    if not len(codes):
        return codes, codes
    size = np.bincount(index.group)[index.group]
    work = np.cumsum(size)
    root = np.arange(len(codes))
    for part in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(work // FRONTIER)) + 1):
        a, b = index.later_neighbours(part[size[part] > 1], max_bits)
        # The links so far join in as one link a row, so pairs are never kept.
        rows = np.flatnonzero(root != np.arange(len(root))) if len(a) else a
        if len(a):
            root = roots(len(codes), np.concatenate([a, rows]), np.concatenate([b, root[rows]]))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return codes[linked], codes[root[linked]]


def _bucket_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            a, b = _links(table["bucket"].to_numpy(), table["code"].to_numpy().view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch["bucket"].to_numpy()
            start = int(np.searchsorted(bucket, bucket[-1]))  # rows are sorted; the last bucket may go on
            if start or (waiting and waiting[-1]["bucket"][-1].as_py() != bucket[0]):
                yield links(pa.Table.from_batches([*waiting, batch.slice(0, start)]))
                waiting = []
            waiting.append(batch.slice(start))
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return run


def _buckets(codes: DataFrame, bucket_rows: int) -> DataFrame:
    """``codes`` once for each of its four blocks; buckets that are too large are split by a block of the other bits."""
    blocks, rest = 64 // BLOCK, 64 - BLOCK
    mask = (1 << BLOCK) - 1
    keys = []
    for i in range(blocks):
        low = F.col("code").bitwiseAND(F.lit((1 << (BLOCK * i)) - 1))
        high = F.shiftleft(F.shiftrightunsigned("code", BLOCK * (i + 1)), BLOCK * i) if i + 1 < blocks else F.lit(0)
        value = F.shiftrightunsigned("code", BLOCK * i).bitwiseAND(F.lit(mask))
        keys.append(F.struct((value + F.lit(i << BLOCK)).alias("bucket"), low.bitwiseOR(high).alias("rest")))
    keyed = codes.select("code", F.inline(F.array(*keys)))
    # There are at most 4 * 2^16 buckets, so this list is small enough to broadcast whatever the input.
    large = keyed.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket", F.lit(True).alias("large"))
    part = rest // blocks
    # Ids of split buckets start above all plain ones, so no bucket holds a fingerprint twice.
    above = (blocks << BLOCK) >> (part + 2)
    second = [
        F.shiftrightunsigned("rest", part * i).bitwiseAND(F.lit((1 << part) - 1)) + F.lit(i << part)
        + F.shiftleft(F.col("bucket") + above, part + 2)
        for i in range(blocks)]
    bucket = F.explode(F.when(F.col("large"), F.array(*second)).otherwise(F.array(F.col("bucket"))))
    return keyed.join(F.broadcast(large), "bucket", "left").select("code", bucket.alias("bucket"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, text_hash, fingerprint, component_id, keep``.

    Documents whose fingerprints differ in at most ``max_bits`` (3 at most)
    bits are linked; ``component_id`` is the smallest ``doc_id`` reachable.
    Null and wordless texts have fingerprint zero and are linked like any other.
    Null ids count only where a component has no other id; it is then null.
    ``keep`` marks one ``(doc_id, text_hash)`` of each component. Repeated rows
    stay repeated, with equal values. An empty table gives no rows.
    """
    if max_bits >= 64 // BLOCK:
        raise ValueError("four blocks find fingerprints that differ in three bits at most")
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                fingerprint(F.col("text"), shingle).alias("code")), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    codes = stored(prints.groupBy("code").agg(F.min(first).alias("first")), "codes")
    buckets = _buckets(codes.select("code"), bucket_rows)
    links = (buckets.repartition("bucket").sortWithinPartitions("bucket", gray_rank(F.col("code")))
             .mapInArrow(_bucket_links(max_bits), "a long, b long"))
    labels = connected_components(links)
    rooted = codes.join(labels, codes["code"] == labels["node"], "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    classes = rooted.join(firsts, "root").select("code", "kept")
    same = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_hash") == F.col("kept.text_hash"))
    return prints.join(classes, "code").select(
        "doc_id", "text_hash", F.col("code").alias("fingerprint"), F.col("kept.doc_id").alias("component_id"),
        same.alias("keep"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all its columns unchanged."""
    kept = keep_rows(docs, near_duplicates(docs, shingle, max_bits).where("keep"))
    return kept.withColumn("__text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "__text_hash"]).drop("__text_hash")
