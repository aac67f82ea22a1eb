import random

from pyspark.sql import functions as F

from freshviews.llm import decontamination
from freshviews.llm.decontamination import align, drop_contaminated, find_contamination
from tests.llm.odd_rows import SCHEMA, documents, odd_documents, with_extra_columns

import numpy as np


def plain_score(a, b):
    """Smith-Waterman score cell by cell."""
    rows, best = [[0] * (len(a) + 1)], 0
    for y in b:
        row = [0]
        for j, x in enumerate(a, 1):
            row.append(max(0, rows[-1][j - 1] + (1 if x == y else -1), rows[-1][j] - 1, row[-1] - 1))
        best = max(best, *row)
        rows.append(row)
    return best


def test_alignment_equals_the_plain_algorithm():
    rng = random.Random(1)
    pairs = [([rng.randint(0, 6) for _ in range(rng.randint(1, 40))], [rng.randint(0, 6) for _ in range(rng.randint(1, 20))]) for _ in range(200)]
    packed = [[np.array(x, "<u4").tobytes() for x in side] for side in zip(*pairs, strict=True)]
    assert align(*packed).tolist() == [plain_score(a, b) for a, b in pairs]


def test_copies_and_edited_copies_are_found(spark):
    rng = random.Random(3)
    vocabulary = [f"wört{i}" for i in range(2000)]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = [text(n) for n in (12, 40, 64, 65, 300)]
    edited = list(items[1])
    for i in range(4, 40, 9):
        edited[i] = "changed"
    del edited[20]
    docs = [
        text(500) + items[0] + text(90), [w.upper() + "," for w in items[1]], text(63) + edited + text(500), items[2] + text(5),
        text(100) + items[3], text(1000) + items[4] + text(1000), text(3000), items[1][:9] + text(200), text(70)]
    table = documents(spark, [" ".join(d) for d in docs])
    benchmark = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(items)], "item_id long, text string, part string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_contamination(with_extra_columns(table), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 1), (3, 2), (4, 3), (5, 4)}
    assert all(found[p] == 1 for p in found if p != (2, 1))
    assert sorted(r.doc_id for r in drop_contaminated(table, benchmark).collect()) == [6, 7, 8]


def test_every_edited_or_shortened_copy_is_found(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [rng.choices(vocabulary, k=rng.randint(20, 64)) for _ in range(60)]
    docs, expected = [], set()
    for i, item in enumerate(items):
        for share in (0.1, 0.15, 0.2):
            copy = list(item)
            for at in rng.sample(range(len(item)), int(share * len(item))):
                copy[at] = f"edit{at}"
            expected.add((len(docs), i))
            docs.append(rng.choices(vocabulary, k=80) + copy + rng.choices(vocabulary, k=80))
        expected.add((len(docs), i))
        docs.append(rng.choices(vocabulary, k=80) + item[: -(-len(item) * 6 // 10)])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = find_contamination(documents(spark, [" ".join(d) for d in docs]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_an_item_in_most_documents_is_still_found(spark):
    item = " ".join(f"common{i}" for i in range(30))
    docs = documents(spark, [f"{i} {item} {i}" for i in range(300)] + ["another text altogether"])
    assert drop_contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).count() == 1


def test_odd_rows(spark):
    docs = with_extra_columns(odd_documents(spark))
    items = spark.createDataFrame([(None, "The same row, TWICE here"), (1, None), (2, ""), (3, "two words"), (4, "a text without an id"), (4, "a text without an id")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()} == {(8, None), (None, 4)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.where("doc_id = 8").count() == 0 and kept.count() == 10
    assert [r.text for r in kept.where("doc_id IS NULL").collect()] == [None]
    none = spark.createDataFrame([], SCHEMA)
    assert find_contamination(none, items).count() == 0
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_clean_texts_with_the_same_id_stay(spark):
    item = "one made up question that nobody else would ask"
    docs = spark.createDataFrame([(None, f"so {item} here"), (None, "a clean text"), (5, item), (5, "another clean text")], "doc_id long, text string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["a clean text", "another clean text"]


def test_text_without_spaces(spark):
    item = "\u6771\u4eac\u306f\u65e5\u672c\u306e\u9996\u90fd\u3067\u3059\u304b"
    docs = documents(spark, [f"\u8cea\u554f\u3067\u3059{item}\u7b54\u3048", "\u5927\u962a\u306f\u65e5\u672c\u306e\u753a\u3067\u3059"])
    found = find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.similarity) for r in found] == [(0, 1.0)]


def test_common_phrases_are_no_seeds(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "RARE", 5)
    rng = random.Random(2)
    phrase = "at the end of the day"
    words = lambda n: " ".join(rng.choice("abcdefghij") + str(rng.randint(0, 500)) for _ in range(n))
    items = [f"{words(6)} {phrase} {words(6)}" for _ in range(30)]
    docs = documents(spark, [f"{words(30)} {phrase} {words(30)}" for _ in range(200)] + items)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    parts = benchmark.select("item_id", F.inline(decontamination._parts(3)(decontamination._words(F.col("text")))))
    seeds = decontamination._seeds(docs, parts, 3)
    assert seeds.groupBy("gram").count().where("count > 5").count() == 0
    assert find_contamination(docs, benchmark).count() == 30
