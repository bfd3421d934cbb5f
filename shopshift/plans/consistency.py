"""Comparison of both shops: what has arrived, what is missing, and which target rows have no source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.operators.match import as_text
from shopshift.operators.stats import union_all
from shopshift.plans import billing
from shopshift.plans.categories import ROOT_IDS
from shopshift.session import run_folder
from shopshift.sources import sinks, tables

# Entity: source table, its id, target table, and the metadata entry that records the source id.
RECORDED = {
    "category": ("catalog_categories", "id", "dest_categories", "source_id"),
    "product": ("catalog_products", "id", "dest_products", "source_id"),
    "customer": ("shop_customers", "id", "dest_customers", "source_id"),
    "order": ("shop_orders", "entity_id", "dest_orders", "source_order_id"),
}


def billing_pairs(spark: SparkSession, base: str, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Source ids, target rows and the pairs of both that match, for ``invoices`` or ``payments``.

    A target row is the order that holds it and its place there, since ids may be missing or repeated.
    """
    t = tables.target(spark, base, "dest_orders", ["id", "metadata", name])
    if name == "invoices":
        source, match = tables.invoices(spark, base, ["order_id", "increment_id"]), billing.match_invoices
    else:
        source, match = tables.payments(spark, base, ["entity_id", "order_id", "last_trans_id"]), billing.match_payments
    found = match(source, billing.migrated_orders(t), t)
    pairs = found.select(as_text("entity_id").alias("source_id"), "target_order_id", F.explode("matches").alias("m")).select(
        "source_id", F.concat_ws("/", "target_order_id", "m.place").alias("target_key"))
    rows = t.select("id", F.posexplode(name).alias("place", "row")).select(
        F.concat_ws("/", "id", "place").alias("target_key"), F.col("row.id").alias("target_id"))
    return source.select(as_text("entity_id").alias("source_id")).distinct(), rows, pairs


def recorded_pairs(spark: SparkSession, base: str, entity: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Source ids, target rows and their pairs, for entities whose target rows record their source id."""
    table, key, target, entry = RECORDED[entity]
    source = tables.read_table(spark, base, table, [key]).select(F.col(key).alias("source_id")).distinct()
    if entity == "category":
        source = source.filter(~F.col("source_id").isin(*ROOT_IDS))
    rows = tables.target(spark, base, target, ["id", "metadata"]).select(
        F.col("id").alias("target_key"), F.col("id").alias("target_id"), F.col("metadata").getItem(entry).alias("source_id"))
    return source.select(as_text("source_id").alias("source_id")), rows.drop("source_id"), rows.select("source_id", "target_key")


def consistency_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per entity: source and target rows, source ids found on the target, missing there and there
    more than once, and target rows without a source.

    The ids that are missing and those that have no source are written to ``out/missing`` and
    ``out/unlinked``, by entity.
    """
    out = out or run_folder(spark, "consistency")
    missing, unlinked, counts = [], [], []
    for entity in (*RECORDED, "invoice", "payment"):
        source, rows, pairs = recorded_pairs(spark, base, entity) if entity in RECORDED else billing_pairs(spark, base, f"{entity}s")
        name = F.lit(entity).alias("entity")
        times = source.join(pairs.groupBy("source_id").agg(F.count("*").alias("n")), "source_id", "left")
        linked = pairs.join(source, "source_id", "left_semi").select("target_key").distinct().withColumn("linked", F.lit(True))
        placed = rows.join(linked, "target_key", "left")
        missing.append(times.filter("n is null").select(name, "source_id"))
        unlinked.append(placed.filter("linked is null").select(name, "target_id"))

        def tally(df: DataFrame, total: str, **parts: Column) -> DataFrame:
            return df.agg(F.count("*").alias(total), *[F.count_if(c).alias(n) for n, c in parts.items()]).select(name, "*")

        counts.append(tally(times, "source_rows", found=F.col("n").isNotNull(), missing=F.col("n").isNull(), repeated=F.coalesce(F.col("n") > 1, F.lit(False)))
                      .join(tally(placed, "target_rows", unlinked=F.col("linked").isNull()), "entity"))
    sinks.write_parquet(union_all(missing), f"{out}/missing", ["entity"])
    sinks.write_parquet(union_all(unlinked), f"{out}/unlinked", ["entity"])
    return sinks.write_parquet(union_all(counts), f"{out}/report").select(
        "entity", "source_rows", "target_rows", "found", "missing", "repeated", "unlinked")


def _recorded_sql(entity: str) -> str:
    table, key, target, entry = RECORDED[entity]
    return f"""
SELECT '{entity}' AS entity, (SELECT count(*) FROM s) AS source_rows, (SELECT count(*) FROM {target}) AS target_rows,
  count(*) FILTER (WHERE n > 0) AS found, count(*) FILTER (WHERE n = 0) AS missing, count(*) FILTER (WHERE n > 1) AS repeated,
  (SELECT count(*) FROM {target} WHERE metadata['{entry}'] IS NULL OR metadata['{entry}'] NOT IN (SELECT sid FROM s)) AS unlinked
FROM (SELECT sid, (SELECT count(*) FROM {target} WHERE metadata['{entry}'] = sid) AS n FROM s)""".replace(
        "FROM s)", f"FROM (SELECT DISTINCT CAST({key} AS VARCHAR) AS sid FROM {table}{' WHERE id NOT IN (1, 2)' if entity == 'category' else ''}))")


def _billing_sql(entity: str, table: str, same: str) -> str:
    return f"""
SELECT '{entity}', count(*), (SELECT CAST(sum(len({entity}s)) AS BIGINT) FROM dest_orders), count(*) FILTER (WHERE n > 0),
  count(*) FILTER (WHERE n = 0), count(*) FILTER (WHERE n > 1),
  (SELECT count(*) FROM (SELECT d.id, unnest(d.{entity}s) AS t FROM dest_orders d) x WHERE NOT EXISTS (
     SELECT 1 FROM {table} i JOIN tmap ON tmap.k = CAST(i.order_id AS VARCHAR) WHERE tmap.tid = x.id AND ({same})))
FROM (SELECT e.entity_id, (SELECT count(*) FROM (SELECT unnest(d.{entity}s) AS t FROM dest_orders d WHERE d.id = tmap.tid) x, (SELECT e.*) i
                           WHERE {same}) AS n
      FROM (SELECT DISTINCT ON (entity_id) * FROM {table}) e LEFT JOIN tmap ON tmap.k = CAST(e.order_id AS VARCHAR))"""


# Counts per entity of what both shops hold.
CONSISTENCY_REPORT_SQL = f"""
WITH tmap AS (SELECT metadata['source_order_id'] AS k, min(id) AS tid FROM dest_orders WHERE metadata['source_order_id'] IS NOT NULL GROUP BY 1)
{" UNION ALL ".join(_recorded_sql(e) for e in RECORDED)}
UNION ALL {_billing_sql("invoice", "shop_invoices", "x.t.metadata['source_increment_id'] = i.increment_id OR ends_with(x.t.invoice_number, i.increment_id)")}
UNION ALL {_billing_sql("payment", "shop_payments", "x.t.transaction_id = i.last_trans_id")}
"""
