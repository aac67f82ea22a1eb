import hashlib
from collections import defaultdict

from freshviews.llm.warc import read_archives, resolve_revisits, write_archives
from freshviews.session import new_run_dir

SCHEMA = "page_id long, url string, html string, text_hash string"


def archived(spark, rows, with_payload=False):
    path = new_run_dir(spark, "archives")
    write_archives(resolve_revisits(spark.createDataFrame(rows, SCHEMA)), path)
    return read_archives(spark, path, with_payload).collect()


def expected(rows):
    same = defaultdict(list)
    for page_id, _, html, _ in rows:
        same[html or ""].append(page_id)
    out = []
    for page_id, _, html, _ in rows:
        data, last = (html or "").encode(), max((i for i in same[html or ""] if i is not None), default=None)
        revisit = len(data) >= 1000 and len(same[html or ""]) > 1 and last is not None and page_id != last
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    return sorted(out, key=str)


def test_archives_give_back_every_page(spark):
    large, hostile = "é" * 500, "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>" * 50
    rows = [(1, "http://a.example/x", large, "x"), (2, "http://a.example/a b\r\nWARC-Type: revisit", large, "x"), (3, None, "x" * 999, "x"),
            (4, "u", "x" * 999, "x"), (5, "u", None, "x"), (6, "u", "", "x"), (7, "u", hostile, "x"), (8, "u", hostile, "x"),
            (9, "u", "z" * 3_000_000, "x"), (10, "u", large, "x"), (10, "u", large, "x"), (None, "u", large, "x"),
            (None, "u", "n" * 1000, "x"), (None, "u", "n" * 1000, "x")]
    found = archived(spark, rows, with_payload=True)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str) == expected(rows)
    html = {r[0]: r[2] or "" for r in rows if r[0]}
    assert all(r.payload.decode() == html[r.page_id] for r in found if r.record_type == "response" and r.page_id)
    assert {r.url for r in found if r.page_id == 2} == {"http://a.example/a%20b%20%20WARC-Type:%20revisit"}


def test_one_payload_for_many_pages_and_no_pages(spark):
    rows = [(i, "u", "same payload " * 100, "x") for i in range(5000)]
    found = archived(spark, rows)
    assert {r.refers_to for r in found if r.record_type == "revisit"} == {4999} and len(found) == 5000
    assert archived(spark, []) == []


def test_files_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr("freshviews.llm.warc.FILE_BYTES", 40_000)
    monkeypatch.setattr("freshviews.llm.warc.SHARED_SIZES", (2_000, 10_000))
    sizes = [0, 1_999, 2_000, 2_001, 10_000, 10_001, 50_000] * 30
    pages = spark.createDataFrame([(i, "u", f"{i:04}".ljust(n, "x")[:n], "x") for i, n in enumerate(sizes)], SCHEMA).coalesce(1)
    path = new_run_dir(spark, "archives")
    write_archives(resolve_revisits(pages), path)
    assert sorted(r.payload_bytes for r in read_archives(spark, path).collect()) == sorted(sizes)
    files = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert max(n for n in files if n < 50_000) < 40_000 + 20 * 400 and sum(n > 50_000 for n in files) == 30


def test_payloads_are_not_shuffled_for_a_few_originals(spark):
    pages = spark.createDataFrame([(i, "u", "same payload " * 100, "x") for i in range(50)], SCHEMA)
    plan = resolve_revisits(pages)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
