"""Incremental order runs over the order extract read as a stream.

Both jobs read ``shop_orders`` with ``readStream`` (files are taken in
arrival order, optionally a bounded number per micro-batch), run with the
``availableNow`` trigger, and keep their progress in a checkpoint folder, so
a stopped run restarted on the same folders continues where it stopped and
ends with the same rows as one uninterrupted run.

* ``order_delta_stream`` keeps the target order table current.  Each
  micro-batch is reduced to the newest admitted version per order (state
  not canceled / held) and upserted into the table: the batch's rows are
  appended to the table's change log (partitioned by batch id), and readers
  take, per order, the row with the latest ``extracted_at``.  A replayed
  micro-batch appends identical copies, which the read collapses, so the
  upsert is idempotent without deleting anything.  Every micro-batch also
  records its high-water mark of ``updated_at``.
* ``order_dedup_stream`` drops repeated deliveries of one order version
  (``entity_id, updated_at``) with a streaming aggregation that keeps, per
  version, the delivery with the earliest ``extracted_at``.  It has no
  watermark on purpose: a copy arriving arbitrarily late is still dropped.
  Its state holds one small row per order version; on a cluster use the
  RocksDB state store provider for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopshift.plans.orders import EXCLUDED_STATES
from shopshift.session import run_folder
from shopshift.sources.tables import latest_version, table_path

# Columns the target order table keeps.
TABLE_COLUMNS = ["entity_id", "increment_id", "status", "state", "updated_at", "grand_total", "extracted_at"]
DEDUP_COLUMNS = ["entity_id", "updated_at", "status", "grand_total", "extracted_at"]
MARK_SCHEMA = "batch_id bigint, mark timestamp, rows bigint"


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def order_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order extract at ``path`` (a folder of Parquet files, or one
    file) as a streaming DataFrame."""
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_single_file(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def admitted(df: DataFrame) -> DataFrame:
    """Order versions a delta run takes: state not canceled or held (a null
    state is kept)."""
    state = F.col("state")
    return df.filter(state.isNull() | ~state.isin(*EXCLUDED_STATES))


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, saving
    progress in ``checkpoint``; raise when the query failed."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- delta upsert


def upsert_batch(table_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: upsert the newest admitted version of each
    order of the micro-batch, and record the batch's high-water mark."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*TABLE_COLUMNS).persist()
        try:
            newest = latest_version(admitted(batch), ["entity_id"], "extracted_at")
            (newest.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id")
             .parquet(f"{table_dir}/changes"))
            (batch.agg(F.max("updated_at").alias("mark"), F.count(F.lit(1)).alias("rows"))
             .filter(F.col("rows") > 0)
             .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "mark", "rows")
             .write.mode("append").parquet(f"{table_dir}/marks"))
        finally:
            batch.unpersist()
    return apply


def current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The target order table: per order, the row with the latest
    ``extracted_at`` among everything upserted so far."""
    changes = spark.read.schema(_table_schema()).parquet(f"{table_dir}/changes")
    return latest_version(changes, ["entity_id"], "extracted_at").select(
        "entity_id", "increment_id", "status", "updated_at", "grand_total")


def stream_marks(spark: SparkSession, table_dir: str) -> DataFrame:
    """High-water marks recorded per micro-batch."""
    return spark.read.schema(MARK_SCHEMA).parquet(f"{table_dir}/marks")


def _table_schema() -> str:
    return ("entity_id bigint, increment_id string, status string, state string, updated_at timestamp, "
            "grand_total decimal(18,2), extracted_at timestamp, batch_id bigint")


def start_table(spark: SparkSession, table_dir: str) -> None:
    """Create the empty change log, so the table reads as empty before the
    first micro-batch with admitted rows."""
    empty = spark.createDataFrame([], _table_schema())
    empty.write.mode("append").partitionBy("batch_id").parquet(f"{table_dir}/changes")


def sync_order_stream(spark: SparkSession, source_path: str, table_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the order table in ``table_dir`` up to date with everything
    available at ``source_path``; resumes from the table's checkpoint."""
    start_table(spark, table_dir)
    source = order_source(spark, source_path, max_files_per_trigger)
    run_available(source, upsert_batch(table_dir), f"{table_dir}/_checkpoint")
    return current_orders(spark, table_dir)


def order_delta_stream(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """The target order table after streaming the whole order extract."""
    table_dir = table_dir or run_folder(spark, "order-table")
    return sync_order_stream(spark, table_path(base, "shop_orders"), table_dir)


# ---------------------------------------------------------------- deduplication


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Per order version (``entity_id, updated_at``), the delivery with the
    earliest ``extracted_at``, as a streaming aggregation."""
    first = F.min_by(F.struct("status", "grand_total", "extracted_at"), "extracted_at")
    return (stream.groupBy("entity_id", "updated_at").agg(first.alias("v"))
            .select("entity_id", "updated_at", "v.status", "v.grand_total", "v.extracted_at"))


def append_versions(out_dir: str) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id")
         .parquet(f"{out_dir}/versions"))
    return apply


def distinct_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per order version, the earliest delivery's values."""
    schema = ("entity_id bigint, updated_at timestamp, status string, grand_total decimal(18,2), "
              "extracted_at timestamp, batch_id bigint")
    v = spark.read.schema(schema).parquet(f"{out_dir}/versions")
    w = F.min_by(F.struct("status", "grand_total"), F.struct("extracted_at", "batch_id"))
    return v.groupBy("entity_id", "updated_at").agg(w.alias("v")).select(
        "entity_id", "updated_at", "v.status", "v.grand_total")


def dedup_order_stream(spark: SparkSession, source_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicate everything available at ``source_path`` into ``out_dir``;
    resumes from the checkpoint kept there."""
    empty = spark.createDataFrame([], "entity_id bigint, updated_at timestamp, status string, "
                                      "grand_total decimal(18,2), extracted_at timestamp, batch_id bigint")
    empty.write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/versions")
    source = order_source(spark, source_path, max_files_per_trigger).select(*DEDUP_COLUMNS)
    run_available(first_deliveries(source), append_versions(out_dir), f"{out_dir}/_checkpoint", "update")
    return distinct_versions(spark, out_dir)


def order_dedup_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Order versions of the whole extract, repeated deliveries dropped."""
    out_dir = out_dir or run_folder(spark, "order-versions")
    return dedup_order_stream(spark, table_path(base, "shop_orders"), out_dir)


# Reference SQL: the order table a full stream leaves behind.
ORDER_DELTA_STREAM_SQL = f"""
SELECT entity_id, increment_id, status, updated_at, grand_total FROM shop_orders
WHERE state IS NULL OR state NOT IN ({", ".join(repr(s) for s in EXCLUDED_STATES)})
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY extracted_at DESC) = 1
"""

# Reference SQL: one row per order version, the earliest delivery's values.
ORDER_DEDUP_STREAM_SQL = """
SELECT entity_id, updated_at, status, grand_total FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY entity_id, updated_at ORDER BY extracted_at) = 1
"""
