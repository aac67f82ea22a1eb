import random
import re

import pytest
import xxhash

from freshviews.llm.components import connected_components
from freshviews.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.odd_rows import SCHEMA, documents, odd_documents, with_extra_columns


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    """Smallest id reachable over links of three bits or fewer, comparing every pair."""
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group)]


def found(df):
    return sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in df.collect()), key=str)


@pytest.mark.parametrize("bucket_rows", [20_000, 3])
def test_components_equal_a_comparison_of_all_pairs(spark, bucket_rows):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 150))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(words).upper())
    rows = list(enumerate(texts, 10))
    rng.shuffle(rows)
    expected = plain_components(rows)
    assert len({c for _, _, c in expected}) < len(rows)
    df = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bucket_rows=bucket_rows)
    assert found(df) == sorted(expected, key=str)


def test_split_buckets_stay_apart_from_the_others(spark, monkeypatch):
    monkeypatch.setattr("freshviews.llm.simhash.fingerprint", lambda text, shingle: text.cast("long"))
    rng = random.Random(9)
    codes = []
    for low in range(3, 15):
        for _ in range(12):
            code = rng.getrandbits(31) << 32 | (low + 1 & 3) << 30 | rng.getrandbits(12) << 16 | low
            codes += [code, code ^ 1 << rng.randint(32, 62)]
    codes = sorted(set(codes))
    group = {c: min(d for d in codes if (c ^ d).bit_count() <= 3) for c in codes}
    rows = near_duplicates(spark.createDataFrame([(c, str(c)) for c in codes], "doc_id long, text string"), bucket_rows=10).collect()
    assert {r.doc_id: r.component_id for r in rows} == group


def test_odd_rows(spark):
    docs = odd_documents(spark)
    expected = plain_components([(r.doc_id, r.text) for r in docs.collect()])
    assert found(near_duplicates(with_extra_columns(docs))) == sorted(expected, key=str)
    kept = drop_near_duplicates(with_extra_columns(docs))
    assert kept.columns == with_extra_columns(docs).columns
    assert kept.count() == len({c for _, _, c in expected}) + 1  # the id 9 has two texts and so heads two components
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_group_of_many_copies_keeps_one(spark):
    assert [r.doc_id for r in drop_near_duplicates(documents(spark, ["copy of a text"] * 500)).collect()] == [0]


def test_chain_is_one_component(spark):
    edges = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b")
    rows = connected_components(edges.union(spark.createDataFrame([(500, 400), (400, 400)], "a long, b long"))).collect()
    assert {(r.node, r.root) for r in rows} == {(i, 0) for i in range(1, 200)} | {(500, 400)}
