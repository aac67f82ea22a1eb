import os

import corpus_pipeline
from freshviews.sources.tables import read_table
from tests.llm.odd_rows import odd_documents, with_extra_columns


def test_stages_narrow_the_corpus_and_keep_its_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, base, "documents")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left < ids and len(left) > len(ids) / 5
        ids = left
    index = corpus_pipeline.STAGES[-1][1](spark, docs, base).collect()
    assert {r.doc_id for r in index} == ids


def test_every_stage_takes_odd_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, with_extra_columns(odd_documents(spark)), base).collect()
    assert corpus_pipeline.run(spark, base).count() > 0
