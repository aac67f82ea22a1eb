import os
import random
from collections import Counter

from tokenizers import Tokenizer

from freshviews.llm.token_totals import TokenTotals, count_tokens
from freshviews.session import new_run_dir
from tests.llm.odd_rows import odd_documents, with_extra_columns

CHANGES = "op string, source string, lang string, tokenizer_version string, n_tokens long, old_n_tokens long, documents string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_batches_add_up_to_a_full_count(spark):
    rng, live, totals = random.Random(8), {}, TokenTotals(spark, new_run_dir(spark, "totals"))
    for batch in range(3):
        changes = []
        for i in range(200):
            key = (rng.choice(["a", "b", None]), rng.choice(["en", None]), rng.choice(["v1", "v2"]))
            if live and rng.random() < 0.3:
                old_key, n = live.pop(rng.choice(sorted(live)))
                changes.append(("delete", *old_key, n, None, "x"))
            elif live and rng.random() < 0.5:
                doc = rng.choice(sorted(live))
                (old_key, n), new = live[doc], rng.randint(0, 90)
                live[doc] = (old_key, new)
                changes.append(("revise", *old_key, new, n, "x"))
            else:
                live[batch * 1000 + i] = (key, n := rng.randint(0, 90))
                changes.append(("insert", *key, n, None, "x"))
        changes += [(None, "a", "en", "v1", 5, 5, "x"), ("other", "a", "en", "v1", 5, 5, "x")]
        table = spark.createDataFrame(changes, CHANGES)
        assert totals.commit(f"batch-{batch}", table)
        assert not totals.commit(f"batch-{batch}", table)
        documents, tokens = Counter(), Counter()
        for key, n in live.values():
            documents[key] += 1
            tokens[key] += n
        assert rows(totals.totals()) == sorted(((*k, documents[k], tokens[k]) for k in documents), key=str)


def test_an_attempt_without_a_commit_and_a_second_writer_count_nothing(spark):
    path = new_run_dir(spark, "totals")
    totals = TokenTotals(spark, path)
    change = spark.createDataFrame([("insert", "a", "en", "v1", 5, None, "x")], CHANGES)
    totals.commit("one", change)
    stray = totals.spark.read.parquet(f"{path}/differences").selectExpr("source", "lang", "tokenizer_version", "documents", "tokens", "'stray' AS attempt")
    stray.write.mode("append").parquet(f"{path}/differences")
    assert rows(totals.totals()) == [("a", "en", "v1", 1, 5)]
    spark.sql("SELECT 'one' AS batch_id, 'stray' AS attempt, current_timestamp() AS committed_at").write.mode("append").parquet(f"{path}/commits")
    assert rows(TokenTotals(spark, path).totals()) == [("a", "en", "v1", 1, 5)]


def test_counts_whole_texts_and_empty_batches(spark):
    docs = with_extra_columns(odd_documents(spark))
    found = docs.select("text", count_tokens(docs, VOCABULARY).alias("n")).collect()
    encode = Tokenizer.from_file(VOCABULARY).encode
    assert [r.n for r in found] == [len(encode(r.text or "", add_special_tokens=False).ids) for r in found]
    totals = TokenTotals(spark, new_run_dir(spark, "totals"))
    assert totals.totals().count() == 0 and totals.commit("none", spark.createDataFrame([], CHANGES)) and totals.totals().count() == 0
