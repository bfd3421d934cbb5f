"""Quarantine (dead-letter) rows: build, append, parse back.

A failed row keeps its whole source record as JSON next to typed errors, the
entity type, the run's batch id and a timestamp, so it can be replayed later.
Rows are appended partitioned by entity type; nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

QUARANTINE_SCHEMA = ("entity_type string, operation string, "
                     "errors array<struct<type:string,field:string,message:string>>, source_data string, "
                     "attempts int, batch_id string, dlq_timestamp timestamp, final_failure boolean")


def error(kind: str, field: str | Column, message: str | Column) -> Column:
    f = F.lit(field) if isinstance(field, str) else field
    m = F.lit(message) if isinstance(message, str) else message
    return F.struct(F.lit(kind).alias("type"), f.cast("string").alias("field"), m.cast("string").alias("message"))


def errors_from_checks(checks: Column, kind: str = "validation") -> Column:
    """Array of error structs from an array of failed check names."""
    return F.transform(checks, lambda c: error(kind, c, c))


def to_quarantine(rows: DataFrame, entity_type: str, errors: Column, batch_id: str,
                  operation: str = "sync", record_cols: list[str] | None = None) -> DataFrame:
    """Quarantine rows for ``rows``: the record as JSON plus its errors."""
    cols = record_cols or [c for c in rows.columns]
    return rows.select(
        F.lit(entity_type).alias("entity_type"),
        F.lit(operation).alias("operation"),
        errors.alias("errors"),
        F.to_json(F.struct(*cols)).alias("source_data"),
        F.lit(0).alias("attempts"),
        F.lit(batch_id).alias("batch_id"),
        F.current_timestamp().alias("dlq_timestamp"),
        F.lit(False).alias("final_failure"),
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine rows written so far, none if nothing failed."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def record_id(source_data: Column) -> Column:
    """The ``id`` of a stored JSON object record; null when the text is not
    a JSON object or has no non-null id (truncated or empty records)."""
    parsed = F.from_json(source_data, "id string", {"mode": "PERMISSIVE"})
    is_object = F.ltrim(source_data).startswith("{")
    return F.when(is_object, parsed["id"])


def record_map(source_data: Column) -> Column:
    """A stored JSON object record as ``map<string,string>`` (nested values
    kept as JSON text); null when it does not parse."""
    return F.from_json(source_data, "map<string,string>", {"mode": "PERMISSIVE"})


def union_quarantine(frames: list[DataFrame]) -> DataFrame:
    """Dead-letter rows from several sources (earlier files, the current
    run) whose column sets differ: columns are matched by name and missing
    ones are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
