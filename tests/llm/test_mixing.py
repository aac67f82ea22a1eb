from collections import Counter

import numpy as np
import pytest

from freshviews.llm.mixing import ATTRIBUTES, rake, sample_mix, topic
from tests.llm.odd_rows import SCHEMA, odd_documents, with_extra_columns

CELLS = "source string, lang string, topic string, tokens double"
TARGETS = "attribute string, value string, share double"


def plain_raking(cells, targets):
    """The textbook loop over a dictionary of cells."""
    weight = {c[:3]: c[3] for c in cells}
    for _ in range(200):
        for i, name in enumerate(ATTRIBUTES):
            sums = Counter()
            for cell, w in weight.items():
                sums[cell[i]] += w
            weight = {cell: w * targets[name][cell[i]] / sums[cell[i]] for cell, w in weight.items()}
    return weight


def test_weights_equal_textbook_raking(spark):
    rng = np.random.default_rng(4)
    cells = [(s, lang, t, float(rng.integers(1, 1000))) for s in ("a", "b", None) for lang in ("en", "fr") for t in ("x", "y")]
    targets = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"x": 0.1, "y": 0.9}}
    rows = [(n, v, w) for n, shares in targets.items() for v, w in shares.items()] + [("lang", "absent", 0.0), ("lang", "ignored", None)]
    found = {tuple(r)[:3]: r.weight for r in rake(spark.createDataFrame(cells, CELLS), spark.createDataFrame(rows, TARGETS)).collect()}
    expected = plain_raking(cells, targets)
    assert found == {c: pytest.approx(w, rel=0.01) for c, w in expected.items()}


def test_sampled_tokens_follow_the_targets(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat('some words of text ', id) AS text", "if(id % 3 = 0, 'large', concat('s', id % 7)) AS source",
        "if(id % 5 = 0, 'fr', 'en') AS lang", "0L AS n_chars")
    targets = [("source", "large", 0.1), *[("source", f"s{i}", 0.9 / 7) for i in range(7)], ("lang", "fr", 0.5), ("lang", "en", 0.5), ("topic", "prose", 1.0)]
    kept = sample_mix(docs, spark.createDataFrame(targets, TARGETS)).collect()
    assert len(kept) > 3000
    assert abs(sum(r.lang == "fr" for r in kept) / len(kept) - 0.5) < 0.03
    assert abs(sum(r.source == "large" for r in kept) / len(kept) - 0.1) < 0.02


def test_small_sources_hardly_change_how_much_is_kept(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('some words of text ', id) AS text", "if(id % 4 = 0, 'a', 'b') AS source", "if(id % 5 = 0, 'fr', 'en') AS lang")
    one = spark.range(1).selectExpr("-1L AS doc_id", "'a short text' AS text", "'new' AS source", "'en' AS lang")
    tail = spark.range(2000).selectExpr("-id AS doc_id", "concat('some words of text ', id) AS text", "concat('t', id) AS source", "'en' AS lang")
    kept = sample_mix(docs).count()
    assert kept > 10_000
    assert abs(sample_mix(docs.union(one)).count() / kept - 1) < 0.02
    assert sample_mix(docs.union(tail)).where("source IN ('a', 'b')").count() > 0.6 * kept


def test_odd_rows(spark):
    docs = with_extra_columns(odd_documents(spark))
    kept = sample_mix(docs)
    assert kept.columns == docs.columns and kept.where("trim(text) = '' OR text IS NULL").count() == 0
    assert sorted(kept.select("doc_id").collect(), key=str) == sorted(sample_mix(docs).select("doc_id").collect(), key=str)
    assert kept.where("doc_id = 8").count() in (0, 2)
    assert sample_mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert docs.select(topic(docs["text"]).alias("t")).where("t = 'prose'").count() == 13
