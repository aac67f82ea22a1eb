import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from freshviews.llm.fm_index import FMIndex, WaveletMatrix
from freshviews.llm.substrings import drop_repeated_passages
from tests.llm.odd_rows import SCHEMA, documents, odd_documents, with_extra_columns


def plain(texts, size=35):
    """Every window of every text in one dictionary."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        left = [x for i, x in enumerate(w) if i not in gone]
        out.append((len(w), len(gone), hashlib.sha256(b" ".join(left)).hexdigest()))
    return out


def test_wavelet_matrix_counts_like_a_plain_count():
    symbols = np.random.default_rng(2).integers(0, 37, 500)
    ranks = WaveletMatrix(symbols, 6)
    c, end = np.arange(500) % 40, np.arange(500)
    assert ranks.rank(c, end).tolist() == [int((symbols[:e] == s).sum()) for s, e in zip(c, end, strict=True)]


@pytest.mark.parametrize("seed", range(5))
def test_index_finds_what_occurs_twice(seed):
    rng = np.random.default_rng(seed)
    parts = [rng.integers(1, 3 + seed, rng.integers(1, 40)) for _ in range(20)]
    text = np.concatenate([np.append(p, 0) for p in parts])
    ends = np.flatnonzero(text == 0)
    starts = np.concatenate([[0], ends[:-1] + 1])
    for least in (2, 5, 9):
        runs = [(i, tuple(text[i : i + least])) for a, b in zip(starts, ends, strict=True) for i in range(a, b - least + 1)]
        seen = Counter(r for _, r in runs)
        expected = {i + k for i, r in runs if seen[r] > 1 for k in range(least)}
        assert set(np.flatnonzero(FMIndex(text).repeated(starts, ends, least))) == expected


def test_equals_a_dictionary_of_all_windows(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "東京"]
    shared = [rng.choices(vocabulary, k=rng.randint(30, 120)) for _ in range(12)]
    texts = []
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 200))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(shared)
            a = rng.randint(0, 20)
            words[(at := rng.randint(0, len(words))) : at] = passage[a : a + rng.randint(30, 100)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += ["a " * 36, "b " * 35, "c d " * 40, texts[0], texts[0], texts[1] + " more"]
    found = drop_repeated_passages(documents(spark, texts), with_text=True).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept_sha256) for r in found] == plain(texts)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in found if r.n_removed)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    found = drop_repeated_passages(with_extra_columns(docs)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((r.doc_id, *p) for r, p in zip(rows, plain([r.text for r in rows]), strict=True)), key=str)
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
