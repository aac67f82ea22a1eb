import random
import re
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freshviews.llm.perplexity import CLASSES, LanguageModel, fit_models
from freshviews.llm.quality_rules import drop_low_quality, measure, score_documents
from freshviews.llm.store import BATCH_ROWS
from freshviews.llm.word_model import PLACE, PairCounts, _packed, _weigh, saved_bits, savings
from freshviews.llm.words import chunks
from tests.llm.odd_rows import SCHEMA, documents, odd_documents, with_extra_columns


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(at) if at.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_count(monkeypatch):
    monkeypatch.setattr("freshviews.llm.words.CHUNK_BYTES", 300)
    rng = random.Random(5)
    pieces = ["a", "b", "é", "東京", " ", " ", "\n", "\n\n", "\t", "\x0b", "\r", "#", "a b c d e f\n", "|", " ", "<x>", "\x1c", "\U0001f600"]
    texts = ["", None, "\n", "a", "a\na", "x y\n \nx y\n", "\nb\n\nb"] + ["".join(rng.choices(pieces, k=rng.randint(0, 120))) for _ in range(300)] + [None, ""]
    found = []
    for chunk in chunks(pa.array(texts, pa.string())):
        found += zip(*(v.tolist() for v in measure(chunk).values()), strict=True)
    assert found == [plain_counts(t) for t in texts]


def test_model_is_a_probability_distribution():
    rng = np.random.default_rng(1)
    seen = np.unique(rng.integers(0, 1 << 20, 5000))
    model = LanguageModel.fit(seen, rng.integers(1, 9, len(seen)))
    assert np.allclose((2.0 ** -model.table().astype(float)).reshape(-1, CLASSES).sum(axis=1), 1, atol=1e-4)


def test_a_worker_lets_go_of_models_it_no_longer_uses():
    models = [LanguageModel.fit(np.arange(5), np.ones(5, np.int64)) for _ in range(3)]
    for model in models:
        model.table()
    kept = [weakref.ref(m) for m in models]
    del models, model
    assert [m() is None for m in kept] == [True, True, False]


def prose(rng, n, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_bands_keep_prose_and_reject_noise(spark):
    rng = random.Random(2)
    good = [prose(rng, rng.randint(40, 400), ["the", "an", "ing", "ou", "re", "ti"]) for _ in range(300)]
    noise = ["".join(rng.choices("qxzjkvwpg;:!? ", k=800)) for _ in range(5)]
    rows = score_documents(with_extra_columns(documents(spark, good + noise))).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert not kept & set(range(300, 305)) and len(kept) >= 297


def ordered_texts(rng, n):
    """Texts of 100 made-up words, each of which only three others follow."""
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300)]
    follow = {w: rng.sample(words, 3) for w in words}
    texts = [[rng.choice(words)] for _ in range(n)]
    for text in texts:
        while len(text) < 100:
            text.append(rng.choice(follow[text[-1]]))
    return texts


def test_word_order_counts(spark):
    rng = random.Random(7)
    texts = ordered_texts(rng, 200)
    shuffled = [rng.sample(text, len(text)) for text in texts[:10]]
    rows = {r.doc_id: r for r in score_documents(documents(spark, [" ".join(t) for t in texts + shuffled])).collect()}
    assert max(rows[i].bits for i in range(200)) < min(rows[i].bits for i in range(200, 210))
    assert not any(rows[i].kept for i in range(200, 210)) and sum(rows[i].kept for i in range(200)) >= 198


def test_texts_with_copies_are_kept(spark):
    texts = [" ".join(t) for t in ordered_texts(random.Random(9), 100)]
    rows = score_documents(documents(spark, texts[:20] * 20 + texts[20:])).collect()
    assert all(r.kept for r in rows if r.doc_id < 400)


def test_turns_change_no_score_and_leave_no_shuffle_on_disk(spark, monkeypatch):
    docs = documents(spark, [" ".join(t) for t in ordered_texts(random.Random(3), 60)])
    docs = docs.select("text", F.lit("en").alias("language"), F.xxhash64("text").alias("text_key"))
    models = spark.sparkContext.broadcast(fit_models(docs))
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
    found = []
    for turns in (1, 2, 3):
        monkeypatch.setattr("freshviews.llm.word_model.TURNS", turns)
        before = set(files())
        saved = saved_bits(docs, models, 50_000)
        assert not [f for f in set(files()) - before if "shuffle_" in f]
        found.append({r.text_key: r.saved for r in saved.collect()})
    assert len(found[0]) == 60 and found[0] == found[1] == found[2]


def test_savings_equal_a_plain_count():
    rng = random.Random(8)
    places = [(rng.randint(0, 5), rng.randint(0, 6), float(rng.randint(1, 20))) for _ in range(60)] + [(9, 9, 4.0)]
    expected = []
    for i, (context, word, spelling) in enumerate(places):
        others = [w for c, w, _ in places[:i] + places[i + 1 :] if c == context]
        p = 2.0**-spelling
        if others:
            p = max(others.count(word) - 0.75, 0) / len(others) + 0.75 * len(set(others)) / len(others) * p
        expected.append(np.log2(p) + spelling)
    found = savings(np.array([c << 16 | w for c, w, _ in places], np.uint64), np.array([x for *_, x in places]))
    assert found == pytest.approx(expected)


def test_counts_of_pairs_are_merged_on_the_way(monkeypatch):
    monkeypatch.setattr("freshviews.llm.word_model.MERGED_PAIRS", 20)
    rng = np.random.default_rng(6)
    parts = [np.sort(rng.integers(0, 9, n) << 16 | rng.integers(0, 9, n)).astype(np.uint64) for n in (1, 70, 3, 50, 40, 90, 2)]
    every = np.concatenate(parts)
    spelling = rng.integers(1, 20, len(every)).astype(float)
    pairs, n = np.unique(every, return_counts=True)
    counts = PairCounts.of(parts)
    assert counts.pairs.tolist() == pairs.tolist() and counts.n.tolist() == n.tolist()
    assert savings(every, spelling, counts).tolist() == savings(every, spelling).tolist()


def test_memory_does_not_grow_with_how_often_words_follow_each_other():
    places = np.zeros(20_000, PLACE)
    places["pair"] = np.sort(np.arange(20_000) % 500) << 16
    places["pair"][1:] = np.diff(places["pair"])
    places["row"] = np.arange(20_000) % 50
    places["spelling"] = 20

    def weighed(n):
        rows = pa.table({"chunk": pa.array(range(n)), "texts": pa.nulls(n, pa.binary()), "n": [len(places)] * n, "places": [_packed(places)] * n})
        tracemalloc.start()
        _weigh(rows)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    weighed(1)
    assert weighed(40) < 2 * weighed(4)


def test_size_of_batches_changes_no_score(spark, monkeypatch):
    docs = documents(spark, [" ".join(t) for t in ordered_texts(random.Random(5), 60)])
    before = spark.conf.get(BATCH_ROWS)
    found = []
    for size in (1000, 7):
        monkeypatch.setattr("freshviews.llm.quality_rules.TEXTS_PER_BATCH", size)
        found.append({r.doc_id: r.bits for r in score_documents(docs).collect()})
    assert len(found[0]) == 60 and found[0] == pytest.approx(found[1])
    assert spark.conf.get(BATCH_ROWS) == before


def test_other_languages_do_not_change_a_small_one(spark, monkeypatch):
    monkeypatch.setattr("freshviews.llm.perplexity.MODEL_ENTRIES", 0)  # two groups of languages
    rng = random.Random(4)
    rows = []
    for i in range(35):
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2)) for _ in range(5)]
        rows += [(10 * i + n, prose(rng, 30, syllables), f"l{i:02}", "s0", 0) for n in range(3 if i < 33 else 2)]
    bits = lambda own: {r.doc_id: r.bits for r in score_documents(spark.createDataFrame(own, SCHEMA).coalesce(1)).collect()}
    every, alone = bits(rows), bits(rows[-2:])
    assert len(every) == len(rows) and {i: every[i] for i in alone} == pytest.approx(alone)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = score_documents(docs).collect()
    short = [r for r in rows if r.doc_id not in (5, 6)]
    expected = [(r.doc_id, *plain_counts(r.text)) for r in docs.collect() if r.doc_id not in (5, 6)]
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in short]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {(r.n_words, r.n_repeat_words) for r in rows if r.doc_id in (5, 6)} == {(60_000, 60_000)}
    assert all(r.base_failed and not r.kept for r in rows if r.n_words < 10)
    assert drop_low_quality(with_extra_columns(docs)).columns == with_extra_columns(docs).columns
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [9, 10])
def test_ten_words_are_enough(spark, n):
    assert score_documents(documents(spark, [" ".join(f"w{i}" for i in range(n))])).first().base_failed == (n < 10)
