"""High-water marks of incremental runs.

For each source table the mark is its greatest ``updated_at``; the next run
selects ``updated_at >= mark`` (inclusive), so it re-reads exactly the ids
whose current row sits on the mark.  Marks are persisted per run in a folder
of their own, and the latest persisted mark per entity is where a restarted
run resumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.operators.broadcast import bounded_broadcast
from shopshift.operators.stats import union_all
from shopshift.session import run_folder
from shopshift.sources import sinks, tables

MARK_SCHEMA = "entity string, mark timestamp, rows_at_mark bigint, recorded_at timestamp"


def mark_of(entity: str, all_rows: DataFrame, current: DataFrame, id_col: str) -> DataFrame:
    """One row: the greatest ``updated_at`` of ``all_rows`` and the number of
    ids whose current row (``current``) has exactly that ``updated_at``."""
    mark = all_rows.agg(F.max("updated_at").alias("mark"))
    at_mark = (current.join(bounded_broadcast(mark, 1), current.updated_at == mark.mark)
               .agg(F.countDistinct(id_col).alias("rows_at_mark")))
    return mark.crossJoin(at_mark).select(F.lit(entity).alias("entity"), "mark", "rows_at_mark")


def current_marks(spark: SparkSession, base: str) -> DataFrame:
    """Marks of orders, invoices, payments, customers and products."""
    def raw(name: str, cols: list[str]) -> DataFrame:
        return tables.read_table(spark, base, name, cols)

    return union_all([
        mark_of("order", raw("shop_orders", ["updated_at"]),
                tables.orders(spark, base, ["updated_at"]), "entity_id"),
        mark_of("invoice", raw("shop_invoices", ["updated_at"]),
                tables.invoices(spark, base, ["updated_at"]), "entity_id"),
        mark_of("payment", raw("shop_payments", ["updated_at"]),
                tables.payments(spark, base, ["entity_id", "updated_at"]), "entity_id"),
        mark_of("customer", raw("shop_customers", ["updated_at"]),
                tables.customers(spark, base, ["updated_at"]), "id"),
        mark_of("product", raw("catalog_products", ["updated_at"]),
                tables.products(spark, base, ["updated_at"]), "id"),
    ])


def save_marks(marks: DataFrame, state_dir: str) -> DataFrame:
    """Append the marks, stamped with the time they were recorded."""
    stamped = marks.withColumn("recorded_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
    sinks.append_parquet(stamped, f"{state_dir}/marks")
    return marks.sparkSession.read.schema(MARK_SCHEMA).parquet(f"{state_dir}/marks")


def resume_marks(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest recorded mark per entity: where the next run starts."""
    m = spark.read.schema(MARK_SCHEMA).parquet(f"{state_dir}/marks")
    return m.groupBy("entity").agg(F.max_by(F.struct("mark", "rows_at_mark"), "recorded_at").alias("m")).select(
        "entity", "m.mark", "m.rows_at_mark")


def high_water_mark(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Compute and persist the marks; return the marks a resumed run reads."""
    state_dir = state_dir or run_folder(spark, "marks")
    save_marks(current_marks(spark, base), state_dir)
    return resume_marks(spark, state_dir)


_LATEST = {
    "order": "SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY extracted_at DESC) = 1",
    "invoice": "SELECT DISTINCT ON (entity_id) * FROM shop_invoices",
    "payment": "SELECT * FROM shop_payments",
    "customer": "SELECT DISTINCT ON (id) * FROM shop_customers",
    "product": "SELECT * FROM catalog_products QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1",
}
_RAW = {"order": "shop_orders", "invoice": "shop_invoices", "payment": "shop_payments", "customer": "shop_customers",
        "product": "catalog_products"}
_ID = {"order": "entity_id", "invoice": "entity_id", "payment": "entity_id", "customer": "id", "product": "id"}

HIGH_WATER_MARK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, (SELECT max(updated_at) FROM {_RAW[e]}) AS mark,
  (SELECT count(DISTINCT {_ID[e]}) FROM ({_LATEST[e]}) c WHERE c.updated_at = (SELECT max(updated_at) FROM {_RAW[e]}))
  AS rows_at_mark"""
    for e in _RAW)
