"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
``with_position`` instead range-partitions the rows on the sort key (Spark
samples the key to balance the ranges, so partitions stay even at any
size), sorts each range, and tags every row with its partition and its
index inside the partition.  The tagged rows are checkpointed to the shared
checkpoint folder, so the tags cannot change if a task is recomputed after
an executor is lost.  Each partition's offset comes from a per-partition
count table with one row per partition, and the exact 1-based position is
offset + index.  Work per task is bounded by the partition size; nothing but
the count table (one row per partition) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopshift.operators.broadcast import bounded_broadcast
from shopshift.session import ensure_checkpoint_dir

# ``monotonically_increasing_id`` keeps the row index in the low 33 bits.
_INDEX_BITS = 33


def with_position(df: DataFrame, key: str, name: str = "position", tiebreak: list[str] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based position of each row in ascending ``key`` order
    (then ``tiebreak`` columns).  ``partitions`` defaults to the session's
    shuffle partition count."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [key, *(tiebreak or [])]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _INDEX_BITS))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so one ordered window over it is cheap.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    joined = tagged.join(bounded_broadcast(offsets, n), "_part")
    return (joined.withColumn(name, F.col("_offset") + F.col("_index") + 1)
            .drop("_part", "_index", "_offset"))
