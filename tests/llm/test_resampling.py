import math
import os
import random
import re
from collections import Counter

import pytest

from freshviews.llm.resampling import SIGNIFICANCE, good_examples, resample
from freshviews.sources.tables import read_table
from tests.llm.odd_rows import SCHEMA, documents, odd_documents, with_extra_columns

LABELS = "doc_id long, quality int, toxic int"


def test_held_out_documents_are_told_apart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    kept = {r.doc_id for r in resample(docs, labels.where("doc_id % 4 != 0")).collect()}
    held_out = labels.where("doc_id % 4 = 0").collect()
    share = lambda rows: sum(r.doc_id in kept for r in rows) / len(rows)
    good = share([r for r in held_out if r.quality == 1 and r.toxic == 0])
    bad = share([r for r in held_out if r.quality == 0])
    toxic = share([r for r in held_out if r.toxic == 1])
    print(good, bad, toxic)
    assert good > 0.85 and bad < 0.5 and toxic < 0.5


def plain_weights(texts, good):
    """The same log weights from dictionaries of n-grams, which no two share as buckets do."""
    grams = []
    for text in texts:
        words, marks = re.findall("[a-z0-9]+", text.lower()), re.findall("[^a-z0-9 ]+", text.lower())
        grams.append(Counter([*words, *zip(words, words[1:]), *(("mark", m) for m in marks)]))
    raw, target = sum(grams, Counter()), sum((grams[i] for i in good), Counter())
    ratios = {}
    for gram, n in raw.items():
        expected = n * target.total() / raw.total()
        ratio = math.log((target[gram] + 0.5) / (expected + 0.5))
        ratios[gram] = math.copysign(max(0.0, abs(ratio) - SIGNIFICANCE / math.sqrt(expected + 0.5)), ratio)
    return [sum(n * ratios[gram] for gram, n in own.items()) for own in grams]


def test_weights_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["sun", "Rain", "wind", "it's", "snow!", "..."] if i % 3 else ["buy", "now", "sun", "!!"], k=rng.randint(0, 40)))
             for i in range(300)]
    good = [i for i in range(200) if i % 3]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)], LABELS)
    found = {r.doc_id: r.log_weight for r in resample(documents(spark, texts), labels, share=1.0).collect()}
    expected = plain_weights(texts, good)
    assert max(expected) > 1 and min(expected) < -1
    assert [found[i] for i in range(300)] == pytest.approx(expected, abs=1e-3)


def test_draws_follow_the_weights(spark):
    rng = random.Random(1)
    docs = documents(spark, ["good words " * rng.randint(1, 3) if i % 2 else "bad terms " * rng.randint(1, 3) for i in range(2000)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(1000)] + [(None, 1, 0), (5, None, None)], LABELS)
    rows = resample(with_extra_columns(docs), labels, share=0.3).collect()
    assert len(rows) == 600 and Counter(r.doc_id % 2 for r in rows)[1] > 590
    assert rows == resample(docs, labels, share=0.3).collect()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], LABELS)
    assert resample(docs, none).count() == 13
    assert {r.log_weight for r in resample(docs, none).collect()} == {0.0}
    assert good_examples(none)[1] == 1.0
    assert resample(spark.createDataFrame([], SCHEMA), none).count() == 0
    assert all(math.isfinite(r.log_weight) for r in resample(docs, spark.createDataFrame([(5, 1, 0), (7, 0, 1)], LABELS), share=1.0).collect())
