"""Broadcast hints only where a size bound holds.

Lookups built from dimension tables (categories, attribute options) carry no
hint: the planner broadcasts a side whose estimated size is below
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution converts a
join to a broadcast at run time when the materialised side turns out small,
so the size check is Spark's own and costs no extra job.  An explicit hint
is used only for sides bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction: one row
    per bucket, per entity or per vocabulary entry, never per data row.
    ``max_rows`` documents the bound at the call site."""
    if max_rows > 1_000_000:
        raise ValueError("bounded_broadcast is meant for sides of at most a million rows")
    return F.broadcast(df)
