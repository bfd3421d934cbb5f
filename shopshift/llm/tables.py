"""Reading the corpus tables and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.session import run_folder
from shopshift.sources.sinks import write_parquet


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats no earlier step.
    """
    return write_parquet(df, run_folder(df.sparkSession, name))


def in_training(doc_id: str, parts: int, held_out: int):
    """True for documents to learn from: all whose id hash does not leave ``held_out``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts != held_out


def set_apart(docs: DataFrame, used: tuple[str, ...]) -> DataFrame:
    """``docs`` with columns other than those ``used`` renamed, so that no column of an operator clashes with them."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in used})
