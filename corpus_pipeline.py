"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. All but
the last return the columns of ``documents``. ``run`` writes each result and
reads it again for the next stage, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshviews.llm import decontamination, mixing, quality_rules, simhash, token_files
from freshviews.llm.queries import vocabulary_path
from freshviews.llm.store import stored
from freshviews.session import new_run_dir
from freshviews.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A sample that follows the target weights of source, language and topic."""
    return mixing.sample_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packed token files, and an index of what they hold."""
    path = new_run_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, vocabulary_path())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token files", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the index of the token files."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
