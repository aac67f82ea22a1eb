import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from freshviews.llm.token_files import BLOCK_IDS, TokenFile, pack, read_token_files, unpack, write_token_files
from freshviews.session import new_run_dir
from tests.llm.odd_rows import SCHEMA, odd_documents, with_extra_columns

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 31, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint64)
    data = pack(ids, width)
    assert len(data) == 1024 * width // 8
    assert np.array_equal(unpack(data, width)[:1000], ids)


def expected_rows(docs, tokenizer):
    rows, start = [], 0
    for r in docs:
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        rows.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return rows


def test_files_give_back_every_document(spark):
    docs = odd_documents(spark).where("doc_id IS NOT NULL AND doc_id != 9")
    path = new_run_dir(spark, "tokens")
    write_token_files(with_extra_columns(docs), path, VOCABULARY)
    expected = expected_rows(sorted(docs.collect(), key=lambda r: r.doc_id), Tokenizer.from_file(VOCABULARY))
    assert sorted(tuple(r) for r in read_token_files(spark, path).collect()) == sorted(expected)
    assert max(n for _, _, n, _ in expected) > 3 * BLOCK_IDS


def test_null_and_repeated_ids_keep_their_texts(spark):
    path = new_run_dir(spark, "tokens")
    write_token_files(odd_documents(spark), path, VOCABULARY)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 9]
    assert [r.start for r in rows[1:]] == list(np.cumsum([r.n_tokens for r in rows])[:-1])


def test_one_file_can_be_read_anywhere(spark):
    path = new_run_dir(spark, "tokens")
    write_token_files(odd_documents(spark).where("doc_id = 5"), path, VOCABULARY)
    content = max((bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()), key=len)
    file = TokenFile(content)
    whole = file.read(0, file.ids)
    text = odd_documents(spark).where("doc_id = 5").first().text
    assert whole[:-1].tolist() == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    for start, stop in ((0, 1), (BLOCK_IDS - 1, BLOCK_IDS + 1), (5, 2 * BLOCK_IDS + 7), (file.ids - 3, file.ids), (9, 9)):
        assert np.array_equal(file.read(start, stop), whole[start:stop])


def test_empty_table(spark):
    path = new_run_dir(spark, "tokens")
    write_token_files(spark.createDataFrame([], SCHEMA), path, VOCABULARY)
    assert read_token_files(spark, path).count() == 0
