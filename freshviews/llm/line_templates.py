"""Drop lines that recur across documents, also where they differ in a name, number or date.

A tree of fixed depth parses each line, as log parsers do: first by its number
of tokens, then by its leading tokens. In a leaf, a token that enough documents
share at its position belongs to the template; any other token is a variable
field. Lines whose template recurs in enough documents are dropped.

Everything is DataFrame code. Leaves that too few lines reach are left out
before any line's tokens are looked at, which is almost all of running text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshviews.llm.store import stored

#: Leading tokens that the tree looks at.
DEPTH = 3
#: Documents in which a template recurs before its lines are dropped.
MIN_DOCUMENTS = 10
#: Share of a line's tokens that the template must fix.
MIN_FIXED = 0.5


def _masked(text: Column) -> Column:
    """Numbers are variable fields everywhere."""
    return F.regexp_replace(text, "[0-9]+", "0")


def _document_lines(docs: DataFrame) -> DataFrame:
    """Each different line of each document once, with its leaf in the tree."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(F.split(_masked(F.col("text")), "\n"))).alias("line"))
    tokens = F.split("line", " ")
    leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, DEPTH))
    return lines.where(F.rlike("line", F.lit(r"[^ \t-\r]"))).withColumn("leaf", leaf)


def _repeated_tokens(found: DataFrame) -> DataFrame:
    """How often each token of a leaf comes again, at its position, in further lines of a document that had it."""
    own = ["leaf", "doc_id", "text_hash"]
    several = found.groupBy(*own).agg(F.collect_list("line").alias("lines")).where(F.size("lines") > 1)
    tokens = several.select(*own, F.explode("lines").alias("line")).select(*own, F.posexplode(F.split("line", " ")).alias("at", "token"))
    return (tokens.groupBy(*own, "at", "token").count().where(F.col("count") > 1)
            .groupBy("leaf", "at", "token").agg(F.sum(1 - F.col("count")).alias("n")))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_fixed: float = MIN_FIXED) -> DataFrame:
    """``doc_id, text_hash, line_hash`` of every line whose template recurs, each once per document."""
    lines = _document_lines(docs)
    leaves = stored(lines.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"), "leaves")
    found = stored(lines.join(leaves, "leaf", "left_semi").withColumn("line_hash", F.xxhash64("line")), "leaf-lines")
    # Equal lines count once from here on, with their number of documents.
    different = found.groupBy("leaf", "line").agg(F.count("*").alias("n"))
    tokens = stored(different.select("leaf", F.xxhash64("line").alias("line_hash"), "n", F.posexplode(F.split("line", " ")).alias("at", "token")), "tokens")
    places = tokens.select("leaf", "at", "token", "n").unionByName(_repeated_tokens(found))
    support = (places.groupBy("leaf", "at", "token").agg(F.sum("n").alias("support"))
               .where(F.col("support") >= min_documents).drop("support"))
    fixed = F.col("t.token").isNotNull()
    # A template's hash combines its fixed tokens in any order, so a line's tokens needn't be gathered.
    part = F.when(fixed, F.xxhash64("tokens.at", "tokens.token"))
    same = [F.col(f"tokens.{c}") == F.col(f"t.{c}") for c in ("leaf", "at", "token")]
    # Joins read written tables on both sides, so adaptive execution can split a line that most documents have.
    templates = stored(tokens.alias("tokens").join(support.alias("t"), same, "left")
                       .groupBy("tokens.leaf", "line_hash").agg(F.coalesce(F.bit_xor(part), F.lit(0)).alias("template"), F.avg(fixed.cast("int")).alias("share"))
                       .where(F.col("share") >= min_fixed).drop("share"), "templates")
    placed = stored(found.drop("line").join(templates, ["leaf", "line_hash"]), "template-lines")
    recurring = stored(placed.select("leaf", "template", "doc_id", "text_hash").distinct().groupBy("leaf", "template").count()
                       .where(F.col("count") >= min_documents).drop("count"), "recurring-templates")
    return placed.join(recurring, ["leaf", "template"], "left_semi").select("doc_id", "text_hash", "line_hash")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_fixed: float = MIN_FIXED) -> DataFrame:
    """``docs`` with ``text`` less its recurring lines, and ``n_lines`` and ``n_dropped`` added.

    ``n_lines`` counts all lines of the text, blank ones included; blank lines
    are never dropped. A document of which nothing is left keeps an empty text.
    Null texts stay null and have no lines. Rows that repeat an id with the same
    text are one document; other repeated ids and null ids are not. An empty
    table stays empty. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    found = (recurring_lines(docs, min_documents, min_fixed).groupBy("doc_id", "text_hash").agg(F.collect_set("line_hash").alias("__drop"))
             .select(F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__text_hash"), "__drop"))
    found = stored(found, "dropped-lines")
    lines = F.split(docs["text"], "\n")
    left = F.filter(lines, lambda line: ~F.array_contains(found["__drop"], F.xxhash64(_masked(line))))
    clean = found["__drop"].isNull()
    same = docs["doc_id"].eqNullSafe(found["__doc_id"]) & (F.xxhash64(docs["text"]) == found["__text_hash"])
    columns = {c: docs[c] for c in docs.columns} | {
        "text": F.when(clean, docs["text"]).otherwise(F.array_join(left, "\n")),
        "n_lines": F.when(docs["text"].isNull(), 0).otherwise(F.size(lines)),
        "n_dropped": F.when(clean, 0).otherwise(F.size(lines) - F.size(left))}
    return docs.join(found, same, "left").select(*[value.alias(name) for name, value in columns.items()])
