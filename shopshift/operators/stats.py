"""Run statistics computed from plans, as one aggregation per plan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKIPPED_ACTIONS = ("skip", "skipped", "duplicate", "no_customer")


def success_rate() -> Column:
    """(created + updated) / processed * 100, 0 when nothing was processed."""
    done = (F.col("created") + F.col("updated")) / F.col("processed") * 100.0
    return F.when(F.col("processed") > 0, done).otherwise(F.lit(0.0)).cast("double")


def action_counts(plan: DataFrame, entity: str) -> DataFrame:
    """One row: processed / created / updated / skipped / failed and the
    success rate ((created + updated) / processed * 100, 0 when empty)."""
    a = F.col("action")
    agg = plan.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(a == "create").alias("created"),
        F.count_if(a == "update").alias("updated"),
        F.count_if(a.isin(*SKIPPED_ACTIONS)).alias("skipped"),
        F.count_if(a == "failed").alias("failed"),
    )
    return agg.select(F.lit(entity).alias("entity"), "processed", "created", "updated", "skipped", "failed",
                      success_rate().alias("success_rate"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
