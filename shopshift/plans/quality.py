"""Validation summary per entity: rows, failing rows, failed checks and the
most frequent failure.

Built on the per-row check lists of the customer and product validations:
one aggregation per entity over (id, check) rows, plus one over the ids.
The check vocabulary is tiny, so ranking checks is an aggregation over a
handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.operators.broadcast import bounded_broadcast
from shopshift.operators.stats import union_all
from shopshift.plans import customers, products
from shopshift.sources import tables


def summarise(entity: str, ids: DataFrame, checks: DataFrame, id_col: str) -> DataFrame:
    """``ids``: one row per id; ``checks``: one row per (id, failed check)."""
    per_check = checks.groupBy("check").agg(F.countDistinct(id_col).alias("ids"))
    # Most ids first, then the alphabetically first name.
    top = per_check.agg(F.min_by("check", F.struct(-F.col("ids"), F.col("check"))).alias("top_check"))
    failed = checks.agg(F.countDistinct(id_col).alias("failed"), F.count(F.lit(1)).alias("checks_failed"))
    rows = ids.agg(F.count(F.lit(1)).alias("rows"))
    return (rows.crossJoin(bounded_broadcast(failed, 1)).crossJoin(bounded_broadcast(top, 1))
            .select(F.lit(entity).alias("entity"), "rows", "failed", "checks_failed", "top_check",
                    (F.col("failed") > 0).alias("has_errors")))


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per entity (customer, product): distinct ids, ids failing a check,
    failed (id, check) pairs, the check most ids fail, and whether any
    failed."""
    cust = summarise("customer", tables.customers(spark, base, ["id"]),
                     customers.customer_checks(spark, base), "source_id")
    prod = summarise("product", tables.products(spark, base, ["id"]),
                     products.product_validation(spark, base), "product_id")
    return union_all([cust, prod])


def _summary_sql(entity: str, id_sql: str, checks_sql: str, id_col: str) -> str:
    return f"""
SELECT '{entity}' AS entity, (SELECT count(*) FROM ({id_sql})) AS rows,
  (SELECT count(DISTINCT {id_col}) FROM ({checks_sql})) AS failed,
  (SELECT count(*) FROM ({checks_sql})) AS checks_failed,
  (SELECT "check" FROM (SELECT "check", count(DISTINCT {id_col}) AS n FROM ({checks_sql}) GROUP BY "check")
   ORDER BY n DESC, "check" LIMIT 1) AS top_check,
  (SELECT count(*) FROM ({checks_sql})) > 0 AS has_errors"""


VALIDATION_SUMMARY_SQL = (
    _summary_sql("customer", "SELECT DISTINCT id FROM shop_customers", customers.CUSTOMER_VALIDATION_SQL,
                 "source_id")
    + "\nUNION ALL\n"
    + _summary_sql("product", "SELECT DISTINCT id FROM catalog_products", products.PRODUCT_VALIDATION_SQL,
                   "product_id")
)
