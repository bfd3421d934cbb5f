"""The plan of one entity, written with everything that belongs to it.

Each job plans its entity against the target as it is, writes to a new folder, and returns
the plan's rows from there:

* ``plans/<entity>``: the plan, by action, with mapped fields;
* ``<entities>/documents``: complete target rows, where the entity has them;
* ``id_maps``: where each source row is on the target;
* ``quarantine``: failed rows with their reasons, and ``retry_schedule``: when they are tried again;
* ``report``: the run's counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.plans import billing, categories, customers, orders, products, run
from shopshift.session import run_folder
from shopshift.sources import sinks


def write_plan(spark: SparkSession, base: str, entity: str, plan: DataFrame, out: str | None) -> DataFrame:
    """Write the plan of one entity and what belongs to it; return the written plan."""
    out = out or run_folder(spark, entity)
    batch = run.run_id()
    if entity == "order":
        written = {entity: run.write_order_outputs(spark, base, plan, out, batch)}
    else:
        written = {entity: sinks.write_parquet(plan, f"{out}/plans/{entity}", ["action"])}
    run.write_id_maps(written, out)
    run.write_failed(written, out, batch, run.failure_checks(spark, base, written))
    run.write_retry_schedule(spark, out, batch)
    run.write_entity_outputs(spark, base, written, out, batch)
    report = run.plan_counts(written).withColumn("batch_id", F.lit(batch))
    if entity == "order":
        report = report.crossJoin(run.amount_migrated(written[entity]))
    sinks.write_json_report(report, f"{out}/report")
    return written[entity]


def category_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Categories below the catalog root: failed, update or create."""
    plan = write_plan(spark, base, "category", categories.category_plan(spark, base), out)
    return plan.select("source_id", "depth", "handle", "action", "target_id")


def product_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Products that are no variant of another: failed, duplicate, update or create."""
    plan = write_plan(spark, base, "product", products.product_plan(spark, base), out)
    return plan.select("source_id", "sku", "type_id", "variant_count", "action", "target_id")


def customer_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Customers: skipped, failed, update or create."""
    plan = write_plan(spark, base, "customer", customers.customer_plan(spark, base), out)
    return plan.select("source_id", "email", "action", "target_id")


def address_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Addresses of customers on the target: failed, no_customer, update or create."""
    plan = write_plan(spark, base, "address", customers.address_plan(spark, base), out)
    return plan.select("address_id", "owner_id", "action", "target_id")


def order_sync(spark: SparkSession, base: str, since=orders.DEFAULT_SINCE, out: str | None = None) -> DataFrame:
    """Orders changed since ``since``: failed, skip (already on the target) or create."""
    plan = write_plan(spark, base, "order", orders.order_plan(spark, base, since), out)
    return plan.select("entity_id", "increment_id", "target_status", "action")


def invoice_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Invoices of migrated orders: failed, skip (already on the target order) or create, with
    small drifts from the order's total corrected."""
    plan = billing.invoice_plan(spark, base).withColumnRenamed("target_invoice_id", "target_id")
    return write_plan(spark, base, "invoice", plan, out).select("entity_id", "target_order_id", "status", "amount", "corrected", "action")


def payment_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Payments of migrated orders: skip when the transaction is already on the target order, else create."""
    plan = billing.payment_plan(spark, base).withColumnRenamed("target_payment_id", "target_id")
    return write_plan(spark, base, "payment", plan, out).select("entity_id", "target_order_id", "provider", "status", "currency", "action")
