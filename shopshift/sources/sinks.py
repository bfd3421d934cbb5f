"""Sinks of a migration run: plans, id maps, quarantine rows and reports.

Every output goes to a new folder of its own; nothing is overwritten in
place.  Each writer returns the rows read back from what it wrote, so later
steps of a run start from the written files instead of recomputing the plan,
and the lineage of a long run is cut at every sink.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # With its schema, since a partitioned table without rows has no file to tell it.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run writes that do not need each other, each to a folder of its own, at the same
    time: cores that one leaves idle while it is planned or ends serve the others."""
    with ThreadPoolExecutor(len(writes) or 1) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(w)) for w in writes]:
            done.result()


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to a Parquet dataset (quarantine rows accumulate)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small report as JSON lines in one file and read it back with
    the same schema."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def append_json(df: DataFrame, path: str) -> None:
    """Append a few rows to a log of JSON lines, in one file that appears whole."""
    df.coalesce(1).write.mode("append").json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
