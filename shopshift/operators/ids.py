"""Deterministic target ids.

A created row gets ``<prefix>_<sha256("<entity>:<source id>")>``: the same
source row gets the same id on every rerun (so reruns are idempotent) and
different source ids get different ids.  No coordination, no sequence, no
driver state: each row computes its own id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target id prefix per entity.
ID_PREFIX = {
    "category": "pcat",
    "product": "prod",
    "variant": "variant",
    "customer": "cus",
    "address": "addr",
    "order": "order",
    "invoice": "inv",
    "payment": "pay",
}


def target_id(entity: str, source_id: Column) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{entity}:"), source_id.cast("string")), 256)
    return F.concat(F.lit(f"{ID_PREFIX[entity]}_"), digest)


def id_map(plan: DataFrame, entity: str, source_col: str = "source_id") -> DataFrame:
    """``entity, source_id, target_id`` of a plan: matched rows keep the
    target id found, created rows get their deterministic id."""
    tid = F.coalesce(F.col("target_id"), target_id(entity, F.col(source_col)))
    return (plan.filter(F.col("action").isin("create", "update", "skip"))
            .select(F.lit(entity).alias("entity"), F.col(source_col).alias("source_id"), tid.alias("target_id")))


ID_MAP_SCHEMA = "entity string, source_id string, target_id string"


def load_id_map(spark: SparkSession, path: str, entity: str | None = None) -> DataFrame:
    """An id map written by an earlier run (``entity, source_id,
    target_id``), optionally of one entity; an empty map when nothing was
    written there yet, so a first run needs no special case."""
    try:
        m = spark.read.schema(ID_MAP_SCHEMA).parquet(path)
        m.inputFiles()
    except AnalysisException:
        return spark.createDataFrame([], ID_MAP_SCHEMA)
    return m if entity is None else m.filter(F.col("entity") == entity)
