"""Pack documents into training sequences of a fixed number of tokens, as few as possible.

A document longer than a sequence is cut; every full piece is a sequence of its
own. The other pieces are packed whole by a grouping genetic algorithm:

1. Pieces are dealt at random to islands of bounded size, so long and short ones
   mix on each and no task holds more than one island.
2. An island starts from best-fit packings. A crossover injects whole well-filled
   sequences of one packing into another, drops those that would use a piece
   twice, and best-fits the displaced pieces. It ends where no packing can have
   fewer sequences.
3. Between epochs the best sequences of an island migrate to the next one. Pieces
   of one length are interchangeable, so they are patterns of lengths that any
   island can fill with pieces of its own.
4. The emptiest sequences of all islands are opened again and packed together, on
   ever fewer islands, so the rounding losses of islands don't add up.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshviews.llm.store import stored
from freshviews.llm.word_encoder import encoder, load_definition

SEQUENCE_TOKENS = 4096
#: An island has about so many pieces, or more where they would fill fewer than ISLAND_SEQUENCES.
ISLAND_PIECES, ISLAND_SEQUENCES = 4096, 64
#: Times that islands exchange their best sequences at most, and crossovers in between.
EPOCHS, CROSSOVERS = 3, 200
POPULATION = 8
#: Share of a sequence that must be filled for it to be injected or to migrate.
WELL_FILLED = 0.995
#: Sequences of an island that are opened again and packed with those of others.
REOPENED = 2

Bins = list[list[int]]


def best_fit(bins: Bins, lengths: Iterable[int], size: int) -> Bins:
    """Put each length into the fullest bin that has room for it, or into a new one; changes ``bins``."""
    room: dict[int, list[int]] = defaultdict(list)
    free = 0  # bit r is set if a bin has room for r more
    for i, content in enumerate(bins):
        if left := size - sum(content):
            room[left].append(i)
            free |= 1 << left
    for n in lengths:
        if fits := free >> n:
            left = n + (fits & -fits).bit_length() - 1
            i = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            i, left = len(bins), size
            bins.append([])
        bins[i].append(n)
        if left > n:
            room[left - n].append(i)
            free |= 1 << (left - n)
    return bins


def cross(injected: Bins, packing: Bins, lengths: Counter, size: int) -> Bins:
    """A packing with the ``injected`` bins as far as ``lengths`` can fill them, then those of ``packing``, then best fit."""
    left, child = Counter(lengths), []
    for content in [*injected, *packing]:
        need = Counter(content)
        if all(left[n] >= k for n, k in need.items()):
            left.subtract(need)
            child.append(list(content))
    return best_fit(child, sorted(left.elements(), reverse=True), size)


def fitness(bins: Bins, size: int) -> tuple[int, float]:
    """Fewer bins first; then fuller ones, as they leave more room in the others."""
    return -len(bins), sum((sum(b) / size) ** 2 for b in bins)


def fewest(lengths: Iterable[int], size: int) -> int:
    """No packing has fewer bins than this."""
    lengths = list(lengths)
    return max(-(-sum(lengths) // size), sum(2 * n > size for n in lengths))


def evolve(lengths: list[int], size: int, own: Bins = (), immigrants: Bins = (), crossovers: int = CROSSOVERS) -> Bins:
    """The best packing that the island finds, from its ``own`` former one and the bins of ``immigrants`` if there are any."""
    rng, counts, bound = random.Random(len(lengths)), Counter(lengths), fewest(lengths, size)
    ordered = sorted(lengths, reverse=True)
    population = [list(own) or best_fit([], ordered, size)]
    if len(population[0]) == bound:
        return population[0]
    if immigrants:
        population.append(cross(immigrants, population[0], counts, size))
    while len(population) < POPULATION:  # packings that are good in different places
        nearly = sorted(lengths, key=lambda n: n * rng.uniform(0.8, 1), reverse=True)
        population.append(best_fit([], nearly, size))
    population.sort(key=lambda bins: fitness(bins, size), reverse=True)
    for _ in range(crossovers):
        if len(population[0]) == bound:
            break
        giver, taker = rng.sample(population, 2)
        full = [b for b in giver if sum(b) >= WELL_FILLED * size] or giver
        kept = sorted(rng.sample(taker, max(1, len(taker) * 9 // 10)), key=sum, reverse=True)
        child = cross(rng.sample(full, rng.randint(1, len(full))), kept, counts, size)
        if fitness(child, size) > fitness(population[-1], size) and child not in population:
            population[-1] = child
            population.sort(key=lambda bins: fitness(bins, size), reverse=True)
    return population[0]


def _place(pieces: pa.Table, immigrants: Bins, size: int) -> pa.Table:
    """One island's pieces with their bin, their offset in it, and whether it is opened again if others can use it."""
    lengths = pieces["length"].to_pylist()
    own: dict[int, list[int]] = defaultdict(list)
    for n, b in zip(lengths, pieces["bin"].to_pylist(), strict=True):
        if b is not None:
            own[b].append(n)
    bins = evolve(lengths, size, list(own.values()), immigrants)
    rows: dict[int, list[int]] = defaultdict(list)
    for row, n in enumerate(lengths):
        rows[n].append(row)
    emptiest = {i for i in sorted(range(len(bins)), key=lambda i: sum(bins[i]))[:REOPENED] if sum(bins[i]) < size}
    number, offset, opened = (np.zeros(len(lengths), kind) for kind in (np.int32, np.int64, bool))
    for i, content in enumerate(bins):
        at = 0
        for n in content:
            row = rows[n].pop()
            number[row], offset[row], opened[row] = i, at, i in emptiest
            at += n
    done = np.full(len(lengths), len(bins) == fewest(lengths, size))
    placed = pieces.drop_columns(["bin", "offset", "opened", "done"])
    for name, column in (("bin", number), ("offset", offset), ("opened", opened), ("done", done)):
        placed = placed.append_column(name, pa.array(column))
    return placed


def _evolved(pieces: DataFrame, size: int) -> DataFrame:
    """Each island's pieces packed; islands that could do better get the best sequences of their neighbours and go on."""
    schema = pieces.schema
    state = stored(pieces.groupBy("island").applyInArrow(lambda own: _place(own, [], size).select(schema.names), schema), "islands")
    for _ in range(EPOCHS - 1):
        if state.where("NOT done").isEmpty():
            break
        islands = state.agg(F.max("island") + 1).first()[0]
        elite = (state.groupBy("island", "bin").agg(F.collect_list("length").alias("lengths"), F.sum("length").alias("filled"))
                 .where(F.col("filled") >= WELL_FILLED * size)
                 .select(((F.col("island") + 1) % islands).alias("island"), "lengths"))

        def go_on(own: pa.Table, others: pa.Table) -> pa.Table:
            if not own.num_rows or own["done"][0].as_py():
                return own
            return _place(own, others["lengths"].to_pylist(), size).select(schema.names)

        state = stored(state.groupBy("island").cogroup(elite.groupBy("island")).applyInArrow(go_on, schema), "islands")
    return state


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each goes to and its ``offset`` there, gapless from 0.

    ``pieces`` has a ``length`` of 1 to ``size`` tokens and any other columns but
    those that this function adds; all are kept, null and repeated rows included.
    An empty table gives no rows.
    """
    columns = pieces.columns
    whole = pieces.where(F.col("length") == size).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < size)
    packed, level = [whole], 0
    while True:
        count, tokens = rest.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        islands = max(1, min(-(-count // ISLAND_PIECES), -(-tokens // (ISLAND_SEQUENCES * size))))
        dealt = rest.select(*columns, F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(level)), F.lit(islands)).alias("island"),
                            F.lit(None).cast("int").alias("bin"), F.lit(None).cast("long").alias("offset"),
                            F.lit(None).cast("boolean").alias("opened"), F.lit(None).cast("boolean").alias("done"))
        state = _evolved(stored(dealt, "dealt"), size)
        number = F.lit(level << 56) + F.shiftleft("island", 20) + F.col("bin")
        last = islands == 1
        packed.append((state if last else state.where("NOT opened")).select(*columns, number.alias("sequence_id"), "offset"))
        if last:
            break
        rest, level = state.where("opened").select(*columns), level + 1
    result = packed[0]
    for part in packed[1:]:
        result = result.unionByName(part)
    return result


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The token ids of ``docs(doc_id, text)`` in pieces of at most ``size``: ``doc_id, piece, start, length, ids_crc32``.

    ``end_id`` follows each document. Only longer documents are cut, and only
    their last piece is shorter than ``size``. ``start`` counts the document's ids
    before the piece. The checksum is over ids of 4 bytes, little-endian;
    ``with_ids`` adds them as ``ids``. Null texts are empty: one piece with the
    end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_definition(tokenizer_path)[0])
    fields = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    fields |= {"ids": pa.binary()} if with_ids else {}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, ends in encoder(shared.value).encode(batch["text"]):
                rows, pieces, starts, lengths, sums, contents = [], [], [], [], [], []
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), size)):
                        part = own[start : start + size]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(len(part))
                        sums.append(zlib.crc32(part))
                        contents += [part.tobytes()] if with_ids else []
                    row += 1
                columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pieces, starts, lengths, sums, *([contents] if with_ids else [])]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], list(fields))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes: :func:`cut_documents` with ``sequence_id`` and ``offset``."""
    return pack(stored(cut_documents(docs, tokenizer_path, end_id, size, with_ids), "pieces"), size)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids, ``sequence_id, ids``, from pieces that were packed ``with_ids``.

    ``lengths`` lists the documents' lengths in order, for attention masks. A
    group holds one sequence, so its size is bounded.
    """
    own = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("own", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(own.alias("own")).select("sequence_id", joined.alias("ids"), F.col("own.length").alias("lengths"))
