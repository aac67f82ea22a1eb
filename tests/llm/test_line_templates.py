import random
import re
from collections import Counter, defaultdict

from freshviews.llm.line_templates import drop_recurring_lines
from tests.llm.odd_rows import SCHEMA, documents, odd_documents, with_extra_columns


def plain(texts, min_documents, min_fixed=0.5):
    """The same parse tree with dictionaries: what is left of each text."""
    mask = lambda line: re.sub("[0-9]+", "0", line)
    leaf = lambda tokens: (len(tokens), *tokens[:3])
    support, recurs = Counter(), defaultdict(set)
    lines = [{mask(x) for x in t.split("\n") if x.strip()} for t in texts]
    for own in lines:
        support.update({(leaf(tokens), i, token) for tokens in (x.split(" ") for x in own) for i, token in enumerate(tokens)})

    def template(line):
        tokens = line.split(" ")
        fixed = tuple(t if support[leaf(tokens), i, t] >= min_documents else None for i, t in enumerate(tokens))
        return (leaf(tokens), fixed) if sum(t is not None for t in fixed) >= min_fixed * len(fixed) else None

    for i, own in enumerate(lines):
        for line in own:
            recurs[template(line)].add(i)
    gone = {t for t, found in recurs.items() if t and len(found) >= min_documents}
    return ["\n".join(x for x in t.split("\n") if not x.strip() or template(mask(x)) not in gone) for t in texts]


def test_equals_a_plain_parse_tree(spark):
    rng = random.Random(11)
    texts = []
    for i in range(120):
        lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(rng.randint(0, 4))]
        lines += rng.choices([f"Posted by user{i} on 2024-01-{i}", "All rights reserved", f"read more about {rng.choice('xyz')} here now", "", "  "], k=3)
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    found = drop_recurring_lines(documents(spark, texts), min_documents=6).orderBy("doc_id").collect()
    expected = plain(texts, 6)
    assert [r.text for r in found] == expected
    assert [r.n_lines - r.n_dropped for r in found] == [len(t.split("\n")) if r.n_lines > r.n_dropped else 0 for t, r in zip(expected, found, strict=True)]
    assert any(r.n_dropped for r in found)


def test_one_document_fixes_no_token_alone(spark):
    """Ten lines of one document share a last word; without other documents it stays a variable field."""
    log = "\n".join(f"job of the {name} done" for name in "abcdefghij")
    texts = [log, *(f"job of the {name} {name}{name}" for name in "klmnopqrst")]
    found = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == plain(texts, 10) == [""] * 11
    assert [r.text for r in drop_recurring_lines(documents(spark, texts), min_fixed=0.7).orderBy("doc_id").collect()] == texts


def test_odd_rows(spark):
    docs = with_extra_columns(odd_documents(spark))
    found = drop_recurring_lines(docs, min_documents=2)
    rows = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()}
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert found.count() == 13
    assert {(1, None, 0, 0), (2, "", 1, 0), (5, "", 1, 1), (6, "", 1, 1), (None, None, 0, 0)} <= rows
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).count() == 0
