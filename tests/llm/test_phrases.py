import random
import re
from collections import Counter, defaultdict

import numpy as np

from freshviews.llm import phrases
from freshviews.llm.phrases import Summary, collocations
from tests.llm.odd_rows import SCHEMA, documents, odd_documents, with_extra_columns


def expected_rows(docs, min_count=10, top=2000):
    """All n-grams counted in memory."""
    counts, words = defaultdict(Counter), Counter()
    for r in docs:
        lang = r.lang or "und"
        text = re.sub("[A-Z]", lambda c: c[0].lower(), r.text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i : i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    rows = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        inside = {s for p, a in frequent.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * a >= 50 * n[s]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(rows)


def spoken(rng, n):
    """Made-up texts of few words with set phrases, double spaces, tabs, marks and line ends."""
    parts = ["new york", "new  york city", "New\tYork", "of course", "a", "b", "c", "d", "\u00e9t\u00e9", "point of view", ".", "\n", "\x0b", "! ", "?"]
    return [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(n)]


def test_equals_counting_everything(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PARTITION_GRAMS", 500)
    rng = random.Random(5)
    docs = (documents(spark, spoken(rng, 60)).union(documents(spark, spoken(rng, 40), lang=None)).union(documents(spark, spoken(rng, 9), lang="und"))
            .union(odd_documents(spark)).repartition(5))
    found = sorted(tuple(r) for r in collocations(with_extra_columns(docs)).collect())
    assert found == expected_rows(docs.collect())
    assert {"new york", "of course"} & {r[2] for r in found}
    few = sorted(tuple(r) for r in collocations(docs, top=3).collect())
    assert few == expected_rows(docs.collect(), top=3)


def test_one_very_long_text(spark):
    rows = collocations(documents(spark, ["a b " * 300_000])).collect()
    assert [tuple(r)[2:] for r in rows] == [("a b a", 299_999, 300_000, 300_000, 600_000, 999_993), ("b a b", 299_999, 300_000, 300_000, 600_000, 999_993)]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_frequent_key_survives_merged_summaries():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 2**32, 50_000), np.repeat(rng.integers(0, 2**32, 100), 10)])
    rng.shuffle(keys)
    parts = [Summary(4 * len(keys) // 10 + 1) for _ in range(7)]
    for i, own in enumerate(np.array_split(keys, 70)):
        parts[i % 7].merge(*np.unique(own, return_counts=True))
    whole = parts[0]
    for other in parts[1:]:
        whole.merge(other.keys, other.counts, other.missing)
    assert len(whole.keys) <= whole.capacity
    different, counts = np.unique(keys, return_counts=True)
    assert set(different[counts >= 10]) <= set(whole.frequent(10))
    assert len(whole.frequent(10)) < 1000
