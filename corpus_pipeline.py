"""From raw documents to a training corpus, one stage after the other.

Every stage takes the documents that the last one kept and returns those that go on, with
the same columns.  Results are written between stages, so a run can lose executors without
starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.llm import decontamination, language, mixing, near_duplicates, secrets
from shopshift.llm.tables import read, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language is clear."""
    return language.drop_unidentified(docs.select(*COLUMNS))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose runs of five words are 80 per cent the same."""
    return near_duplicates.drop_near_duplicates(docs, shingle=5, similarity=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, base, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return secrets.redact(docs, secrets.scan(docs.withColumn("path", F.col("source"))))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """A sample with more even sources, languages and topics, and each document's sampling weight."""
    return mixing.mix(docs)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table below ``base``."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), name)
    return docs
