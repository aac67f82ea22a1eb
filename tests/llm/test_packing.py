import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from freshviews.llm import packing
from freshviews.llm.packing import best_fit, cross, evolve, fewest, pack, pack_documents, sequences
from tests.llm.odd_rows import SCHEMA, odd_documents, with_extra_columns

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_gapless(rows, size):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for own in by_sequence.values():
        own.sort()
        assert [at for at, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1].tolist()]
        assert sum(n for _, n in own) <= size
    return len(by_sequence)


def triplets(rng, n, size=1000):
    """Lengths that fill ``n`` sequences exactly, by threes; best fit alone doesn't find that."""
    lengths = []
    for _ in range(n):
        a = rng.randint(380, 490)
        b = rng.randint(250, (size - a) // 2)
        lengths += [a, b, size - a - b]
    return lengths


def test_every_piece_of_odd_documents_has_a_place(spark):
    docs = with_extra_columns(odd_documents(spark))
    rows = pack_documents(docs, VOCABULARY, 1, size=512, with_ids=True)
    found = rows.collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = Counter()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 512)):
            own = ids[start : start + 512]
            expected[r.doc_id, piece, start, len(own), zlib.crc32(own.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    assert assert_gapless(found, 512) == -(-sum(r.length for r in found) // 512)
    content = {r.sequence_id: bytes(r.ids) for r in sequences(rows).collect()}
    for r in found:
        assert content[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)


def test_islands_lose_nothing_and_pack_as_well_as_one(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_PIECES", 60)
    monkeypatch.setattr(packing, "ISLAND_SEQUENCES", 10)
    rng = random.Random(2)
    lengths = [min(1000, int(rng.lognormvariate(5, 1)) + 1) for _ in range(1500)]
    rows = pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long"), 1000).collect()
    assert sorted((r.id, r.length) for r in rows) == list(enumerate(lengths))
    assert assert_gapless(rows, 1000) <= fewest(lengths, 1000) + 1


def test_migration_goes_on_where_islands_could_do_better(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_PIECES", 60)
    monkeypatch.setattr(packing, "ISLAND_SEQUENCES", 20)
    monkeypatch.setattr(packing, "CROSSOVERS", 20)
    lengths = triplets(random.Random(7), 60)
    rows = pack(spark.createDataFrame([(n,) for n in lengths], "length long"), 1000).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert assert_gapless(rows, 1000) < len(best_fit([], sorted(lengths, reverse=True), 1000))


def test_crossovers_beat_best_fit():
    lengths = triplets(random.Random(1), 40)
    bins = evolve(lengths, 1000)
    assert sorted(n for b in bins for n in b) == sorted(lengths)
    assert fewest(lengths, 1000) <= len(bins) < len(best_fit([], sorted(lengths, reverse=True), 1000)) - 2


def test_injected_bins_use_no_piece_twice():
    lengths = Counter([600, 400, 400, 300, 300])
    child = cross([[600, 400], [600, 300]], [[400, 600], [400, 300, 300]], lengths, 1000)
    assert sorted(map(sorted, child)) == [[300, 300, 400], [400, 600]]


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), VOCABULARY, 1).count() == 0
