import os
import random

import pyarrow as pa
import pytest

from freshviews.llm import word_encoder
from freshviews.llm.word_encoder import WordEncoder

PIECES = ["a", "the", "The", "It's", "'re", "12", "\u00e9", "\u00c9", "\u6771\u4eac", "\U0001f600", " ", " ", " ", "  ", "\n", "\n", "\r\n", "\t",
          "\xa0", "\u2003", "\u3000", "\x1c", "\x85", "\0", "\u00b2", "\u00bd", "e\u0301", "\u0301", "=", "\u0338", "\u0130", "\u03a3", "_", "!!", ".", ","]
ADDED = ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("stored_ids", [word_encoder.STORED_IDS, 300])
def test_ids_equal_those_of_whole_texts(monkeypatch, vocabulary, stored_ids):
    monkeypatch.setattr(word_encoder, "STORED_IDS", stored_ids)
    monkeypatch.setattr("freshviews.llm.words.CHUNK_BYTES", 300)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    assert encoder.by_word
    rng = random.Random(3)
    for i in range(120):
        texts = ["".join(rng.choices(PIECES + ADDED * (i % 3 == 0), k=rng.randint(0, 12))) for _ in range(40)]
        expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        found = [ids[a:b].tolist() for ids, ends in encoder.encode(pa.array(texts)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        assert found == expected
