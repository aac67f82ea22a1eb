"""The operators of this package applied to a folder of tables.

Each function takes ``(spark, base_dir)``, reads whole tables (``documents``,
``pages``, ``benchmark``, ``labels``) and returns one operator's full result.
The vocabulary file comes from the folder in the environment variable
``TOKENIZER_DIR``, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshviews.llm import (decontamination, line_templates, mixing, packing, phrases, quality_rules, resampling, simhash,
                            substrings, token_files, warc)
from freshviews.session import new_run_dir
from freshviews.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Vocabulary of packed sequences, and the id that ends each of their documents.
SEQUENCE_VOCABULARY, SEQUENCE_END = "word_bpe_49k.json", 1


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the item and its similarity."""
    return decontamination.find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def packed_token_files(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as bit-packed token files and return what the files give back for each."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path or vocabulary_path())
    return token_files.read_token_files(spark, path)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    return quality_rules.score_documents(read_table(spark, base_dir, "documents")).drop("text_hash")


def deduplicated_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives that store repeated payloads once, and return what the archives hold."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(warc.resolve_revisits(read_table(spark, base_dir, "pages")), path)
    return warc.read_archives(spark, path).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def documents_without_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text less the lines whose template recurs across documents."""
    docs = line_templates.drop_recurring_lines(read_table(spark, base_dir, "documents"))
    return docs.select("doc_id", "text", "n_lines", "n_dropped")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of the documents whose tokens follow tempered weights of source, language and topic."""
    return mixing.sample_mix(read_table(spark, base_dir, "documents"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left without it."""
    return substrings.drop_repeated_passages(read_table(spark, base_dir, "documents"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's phrases of two and three words whose parts rarely occur without each other."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The training sequence of 4096 tokens, and the place in it, of every piece of every document."""
    path = tokenizer_path or vocabulary_path(SEQUENCE_VOCABULARY)
    return packing.pack_documents(read_table(spark, base_dir, "documents"), path, SEQUENCE_END)
