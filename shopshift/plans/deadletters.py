"""Dead-letter jobs: retry schedule, replay, retention, exports and counts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopshift.operators.quarantine import record_id, record_map
from shopshift.session import run_folder
from shopshift.sources import sinks, tables

# Attempts after which a dead-letter row becomes a final failure.
MAX_ATTEMPTS = 3
# Back-off per attempt, in seconds.
RETRY_DELAY_SECONDS = 5
# Default retention window and reference time of a purge.
DEFAULT_RETENTION_DAYS = 180
DEFAULT_NOW = dt.datetime(2025, 1, 1)
# Number of error entries shown, and the length they are cut to.
FIRST_ERRORS, ERROR_TEXT_MAX = 5, 100
# Fixed columns of the CSV export.
CSV_FIXED = ["entity_type", "operation", "batch_id", "attempts", "dlq_timestamp", "final_failure",
             "error_count", "error_messages"]


def _dead_letters(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return tables.read_table(spark, base, tables.QUARANTINE_TABLE, cols)


def schedule(dl: DataFrame) -> DataFrame:
    """Retry decision per dead-letter row."""
    retry = ~F.col("final_failure") & (F.col("attempts") < MAX_ATTEMPTS)
    new_attempts = F.when(retry, F.col("attempts") + 1).otherwise(F.col("attempts"))
    retry_at = F.when(retry, F.col("dlq_timestamp") + F.make_dt_interval(
        secs=(new_attempts * RETRY_DELAY_SECONDS).cast("decimal(18,6)")))
    return dl.select("*", F.when(retry, F.lit("retry")).otherwise(F.lit("final")).alias("decision"),
                     new_attempts.cast("int").alias("new_attempts"), retry_at.alias("retry_at"))


def retry_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Per dead-letter row: retry (and when) or final failure."""
    dl = _dead_letters(spark, base, ["entity_type", "batch_id", "attempts", "final_failure", "dlq_timestamp"])
    return schedule(dl).select("entity_type", "batch_id", "attempts", "decision", "new_attempts", "retry_at")


RETRY_SCHEDULE_SQL = f"""
SELECT entity_type, batch_id, attempts,
  CASE WHEN NOT final_failure AND attempts < {MAX_ATTEMPTS} THEN 'retry' ELSE 'final' END AS decision,
  CAST(CASE WHEN NOT final_failure AND attempts < {MAX_ATTEMPTS} THEN attempts + 1 ELSE attempts END AS INTEGER) AS new_attempts,
  CASE WHEN NOT final_failure AND attempts < {MAX_ATTEMPTS}
       THEN dlq_timestamp + to_seconds({RETRY_DELAY_SECONDS} * (attempts + 1)) END AS retry_at
FROM dead_letters
"""


def replay(dl: DataFrame) -> DataFrame:
    """Retryable rows with the outcome of parsing their stored record."""
    return (dl.filter(~F.col("final_failure"))
            .withColumn("succeeded", record_id(F.col("source_data")).isNotNull()))


# One line per replay that is complete; what is not named here does not count.
REPLAY_LOG = "batch_id string, at timestamp, quarantine string, archive string"


def replay_log(spark: SparkSession, store: str) -> DataFrame:
    """The complete replays of a store, none if it has none yet."""
    try:
        return spark.read.schema(REPLAY_LOG).json(f"{store}/replays")
    except AnalysisException:
        return spark.createDataFrame([], REPLAY_LOG)


def quarantined(spark: SparkSession, base: str, store: str) -> DataFrame:
    """The dead-letter rows after all replays of ``store``."""
    newest = replay_log(spark, store).agg(F.max_by("quarantine", "at").alias("path")).first()["path"]
    return spark.read.parquet(newest) if newest else _dead_letters(spark, base)


def run_replay(spark: SparkSession, base: str, store: str, batch_id: str) -> DataFrame:
    """Move the retryable rows of the quarantine to the archive, and put those
    that fail again back with one more attempt; return the archived rows.

    Archive and new quarantine are written to new folders, and count only once
    a line in the log names both.  So a replay that stops halfway changes
    nothing and can be started again, and a ``batch_id`` is replayed only once.
    """
    done = replay_log(spark, store).filter(F.col("batch_id") == batch_id).select("archive").first()
    if done:
        return spark.read.parquet(done["archive"])
    folder = f"{store}/tables/{uuid.uuid4().hex}"
    held = quarantined(spark, base, store)
    archive = sinks.write_parquet(replay(held), f"{folder}/archive")
    again = (archive.filter(~F.col("succeeded")).drop("succeeded").withColumn("attempts", F.col("attempts") + 1)
             .withColumn("final_failure", F.col("attempts") >= MAX_ATTEMPTS))
    sinks.write_parquet(held.filter("final_failure").unionByName(again), f"{folder}/quarantine")
    line = spark.createDataFrame([(batch_id, dt.datetime.now(), f"{folder}/quarantine", f"{folder}/archive")], REPLAY_LOG)
    sinks.append_json(line, f"{store}/replays")
    return archive


def quarantine_replay(spark: SparkSession, base: str, store: str | None = None, batch_id: str = "first") -> DataFrame:
    """Replay the retryable rows, and return per entity type how many there
    were, how many now parse, and the rest."""
    r = run_replay(spark, base, store or run_folder(spark, "quarantine"), batch_id)
    return r.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if("succeeded").alias("succeeded"),
        F.count_if(~F.col("succeeded")).alias("still_failing"))


QUARANTINE_REPLAY_SQL = """
WITH r AS (
  SELECT entity_type,
    COALESCE(CASE WHEN json_valid(source_data) THEN json_type(source_data) = 'OBJECT'
             AND json_type(source_data, '$.id') IS NOT NULL AND json_type(source_data, '$.id') <> 'NULL' END, false) AS ok
  FROM dead_letters WHERE NOT final_failure
)
SELECT entity_type, count(*) AS processed, count(*) FILTER (WHERE ok) AS succeeded,
  count(*) FILTER (WHERE NOT ok) AS still_failing
FROM r GROUP BY entity_type
"""


def retention_purge(spark: SparkSession, base: str, days: int = DEFAULT_RETENTION_DAYS,
                    now: dt.datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Write the rows inside the retention window to ``out/dead_letters``, and
    return kept and purged rows per entity type."""
    dl = _dead_letters(spark, base)
    keep = F.col("dlq_timestamp") >= F.lit(now) - F.make_dt_interval(days=F.lit(days))
    sinks.write_parquet(dl.filter(keep), f"{out or run_folder(spark, 'retention')}/dead_letters", ["entity_type"])
    return dl.groupBy("entity_type").agg(F.count_if(keep).alias("kept"), F.count_if(~keep).alias("purged"))


RETENTION_PURGE_SQL = f"""
SELECT entity_type,
  count(*) FILTER (WHERE dlq_timestamp >= TIMESTAMPTZ '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}+00' - INTERVAL {DEFAULT_RETENTION_DAYS} DAY) AS kept,
  count(*) FILTER (WHERE NOT (dlq_timestamp >= TIMESTAMPTZ '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}+00' - INTERVAL {DEFAULT_RETENTION_DAYS} DAY)) AS purged
FROM dead_letters GROUP BY entity_type
"""


def quarantine_flat(dl: DataFrame, keys: list[str]) -> DataFrame:
    """Fixed columns plus ``src_<key>`` per stored record key."""
    rec = record_map(F.col("source_data"))
    return dl.select(
        "entity_type", "operation", "batch_id", "attempts", "dlq_timestamp", "final_failure",
        F.size(F.coalesce("errors", F.array())).alias("error_count"),
        F.array_join(F.transform(F.coalesce("errors", F.array()), lambda e: e["message"]), " | ")
        .alias("error_messages"),
        *[rec.getItem(k).alias(f"src_{k}") for k in keys],
    )


def record_keys(dl: DataFrame) -> list[str]:
    """Sorted union of the keys of all stored records (the column set of the
    export; bounded by the record schemas, not by the row count)."""
    keys = (dl.select(F.explode(F.map_keys(record_map(F.col("source_data")))).alias("k"))
            .distinct().orderBy("k"))
    return [r["k"] for r in keys.collect()]


# Quotes inside a value are doubled; times keep their microseconds and texts their outer white space.
CSV_FORMAT = {"header": True, "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def quarantine_csv_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Dead-letter rows as CSV files with a header in ``out/csv``: fixed
    columns plus one column per key of the stored source records (the union of
    keys over all rows).  Returns the rows as the files hold them."""
    dl = _dead_letters(spark, base)
    path = f"{out or run_folder(spark, 'quarantine-export')}/csv"
    flat = quarantine_flat(dl, record_keys(dl))
    flat.write.mode("errorifexists").options(**CSV_FORMAT).csv(path)
    return spark.read.schema(flat.schema).options(multiLine=True, **CSV_FORMAT).csv(path)


def first_errors(spark: SparkSession, base: str) -> DataFrame:
    """The first five error messages of the dead letter, cut to 100
    characters."""
    dl = _dead_letters(spark, base, ["entity_type", "errors", "dlq_timestamp", "batch_id"])
    entries = (dl.withColumn("_row", F.monotonically_increasing_id())
               .select("dlq_timestamp", "batch_id", "_row", "entity_type", F.posexplode("errors").alias("pos", "e")))
    top = entries.orderBy("dlq_timestamp", "batch_id", "_row", "pos").limit(FIRST_ERRORS)
    # At most five rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("dlq_timestamp", "batch_id", "_row", "pos")))
    return ranked.select(F.col("rank").cast("int"), "entity_type",
                         F.substring(F.col("e.message"), 1, ERROR_TEXT_MAX).alias("message"))


FIRST_ERRORS_SQL = f"""
WITH d AS (SELECT *, row_number() OVER () AS rid FROM dead_letters),
e AS (SELECT dlq_timestamp, batch_id, rid, entity_type, unnest(errors) AS e, generate_subscripts(errors, 1) AS pos FROM d)
SELECT CAST(row_number() OVER (ORDER BY dlq_timestamp, batch_id, rid, pos) AS INTEGER) AS rank, entity_type,
  left(e.message, {ERROR_TEXT_MAX}) AS message
FROM e ORDER BY dlq_timestamp, batch_id, rid, pos LIMIT {FIRST_ERRORS}
"""


def quarantine_counts(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter rows per entity type and in total (entity type null)."""
    dl = _dead_letters(spark, base, ["entity_type", "final_failure", "dlq_timestamp"])
    return dl.rollup("entity_type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("final_failure")).alias("final"),
        F.count_if(~F.col("final_failure")).alias("retryable"),
        F.max("dlq_timestamp").alias("latest"))


QUARANTINE_COUNTS_SQL = """
SELECT entity_type, count(*) AS items, count(*) FILTER (WHERE final_failure) AS final,
  count(*) FILTER (WHERE NOT final_failure) AS retryable, max(dlq_timestamp) AS latest
FROM dead_letters GROUP BY ROLLUP (entity_type)
"""


def quarantine_records(dl: DataFrame, entity_type: str | None = None) -> DataFrame:
    """Dead-letter rows as export records: run fields, errors, and the
    stored record parsed to a map (null when it does not parse)."""
    if entity_type is not None:
        dl = dl.filter(F.col("entity_type") == entity_type)
    return dl.select(
        "entity_type", "operation", "batch_id", "attempts", "dlq_timestamp", "final_failure",
        F.coalesce("errors", F.array().cast("array<struct<type:string,field:string,message:string>>"))
        .alias("errors"),
        record_id(F.col("source_data")).alias("record_id"),
        record_map(F.col("source_data")).alias("record"),
        "source_data",
    )


def quarantine_json_export(spark: SparkSession, base: str, entity_type: str | None = None, out: str | None = None) -> DataFrame:
    """Every dead-letter row (or those of one entity type) as an export record,
    written as JSON lines per entity type to ``out/json``.  Returns the records
    as the files hold them."""
    records = quarantine_records(_dead_letters(spark, base), entity_type)
    path = f"{out or run_folder(spark, 'quarantine-export')}/json"
    records.write.mode("errorifexists").partitionBy("entity_type").json(path)
    return spark.read.schema(records.schema).json(path).select(*records.columns)
