"""Run-level jobs: the whole migration in dependency order, its dry run,
the order / invoice / payment run, order bundles and run advice.

A run computes every entity plan as a DataFrame, writes each plan once to a
folder of its own (partitioned by action), and derives everything else from
the written plans: id maps, quarantine rows for failed rows, and the run
report.  Statistics are one aggregation per plan; nothing is counted on the
driver.  A dry run computes the same report from the same plans and writes
nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.functions import money
from shopshift.operators import ids, match
from shopshift.operators.broadcast import bounded_broadcast
from shopshift.operators.quarantine import error, errors_from_checks, read_quarantine, to_quarantine
from shopshift.operators.stats import action_counts, success_rate, union_all
from shopshift.plans import billing, categories, customers, deadletters, order_documents, orders, products
from shopshift.session import run_folder
from shopshift.sources import sinks, tables

# Entities in the order a run plans and writes them: categories before
# products, orders before invoices and payments.
ENTITY_ORDER = ("category", "product", "customer", "address", "order", "invoice", "payment")

# Source id column of each entity plan.
SOURCE_ID = {
    "category": "source_id",
    "product": "source_id",
    "customer": "source_id",
    "address": "address_id",
    "order": "entity_id",
    "invoice": "entity_id",
    "payment": "entity_id",
}

# Advice thresholds of a run report (percent and fractions of processed rows).
LOW_SUCCESS_RATE = 90.0
TARGET_SUCCESS_RATE = 95.0
HIGH_FAILURE_SHARE = 0.10
MANY_SKIPPED_SHARE = 0.05

REPORT_COLUMNS = ["entity", "processed", "created", "updated", "skipped", "failed", "success_rate"]


# ---------------------------------------------------------------- plans


def entity_plans(spark: SparkSession, base: str, since=None, keep: Callable | None = None) -> dict[str, DataFrame]:
    """Every entity plan, keyed by entity, each with ``action`` and
    ``target_id`` (the matched target row, null when created).  Orders are
    selected from ``since`` on (``None``: all orders).

    What one plan creates counts as present on the target for those after it:
    addresses find customers, and invoices and payments find orders, that the
    same run creates.  ``keep(entity, plan, earlier)`` is called with each plan
    in turn, for example to write it, and returns the rows that the later
    plans see."""
    plans: dict[str, DataFrame] = {}

    def add(entity: str, plan: DataFrame) -> DataFrame:
        plans[entity] = keep(entity, plan, plans) if keep else plan
        return plans[entity]

    add("category", categories.category_plan(spark, base))
    add("product", products.product_plan(spark, base))
    customer_plan = add("customer", customers.customer_plan(spark, base))
    add("address", customers.address_plan(spark, base, customers.customers_by_email_after(spark, base, customer_plan)))
    order_plan = add("order", orders.order_plan(spark, base, since))
    order_map = order_map_with_created(order_plan, tables.target(spark, base, "dest_orders", ["id", "metadata"]))
    add("invoice", billing.invoice_plan(spark, base, order_map).withColumnRenamed("target_invoice_id", "target_id"))
    add("payment", billing.payment_plan(spark, base, order_map).withColumnRenamed("target_payment_id", "target_id"))
    return plans


def plan_counts(plans: dict[str, DataFrame]) -> DataFrame:
    """One report row per entity: processed, created, updated, skipped,
    failed and success rate."""
    return union_all([action_counts(plans[e], e) for e in ENTITY_ORDER if e in plans])


def run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def write_run(spark: SparkSession, base: str, since, out: str, batch_id: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write every plan (in entity order) and return the written plans and where
    products are after them; the order plan comes with its documents, bundles
    and failure reasons.  The product map is written too, as orders, invoices
    and the id map all look products up."""
    product_map: list[DataFrame] = []

    def keep(entity: str, plan: DataFrame, earlier: dict[str, DataFrame]) -> DataFrame:
        if entity == "order":
            return write_order_outputs(spark, base, plan, out, batch_id, earlier, *product_map)
        written = sinks.write_parquet(plan, f"{out}/plans/{entity}", ["action"])
        if entity == "product":
            product_map.append(sinks.write_parquet(product_map_after(spark, base, written), f"{out}/product_map"))
        return written

    return entity_plans(spark, base, since, keep), product_map[0]


def order_failure_errors() -> Column:
    """Why an order plan row failed, one error per reason."""
    cent = F.lit(Decimal("0.01"))
    return F.array_compact(F.array(
        F.when(F.col("billing_address").isNull(), error("validation", "billing_address", "billing address is missing")),
        F.when(F.size("items") == 0, error("validation", "items", "order has no lines")),
        F.when(F.col("discrepancy") > cent, error(
            "checksum", "grand_total",
            F.concat(F.lit("lines, tax, shipping and discount differ from the total by "),
                     F.col("discrepancy").cast("string")))),
    ))


def planned_ids(plan: DataFrame, entity: str, key: str, value: str) -> DataFrame:
    """Where a plan's rows are on the target once it is applied: source id as text -> target id."""
    found = ids.id_map(plan.withColumn("source_id", F.col(SOURCE_ID[entity]).cast("string")), entity)
    return match.unique_lookup(found, "source_id", "target_id", key, value)


def product_map_after(spark: SparkSession, base: str, plan: DataFrame) -> DataFrame:
    """``orders.migrated_products`` as it is after the product plan: planned
    products, and the children that are variants of them."""
    planned = planned_ids(plan, "product", "source_key", "target_product_id")
    children = (products.variants(spark, base).join(planned, F.col("parent_id").cast("string") == F.col("source_key"))
                .groupBy(F.col("child_id").cast("string").alias("source_key"))
                .agg(F.min("target_product_id").alias("target_product_id")))
    later = [p.withColumn("variant_id", ids.target_id("variant", F.col("source_key"))) for p in (planned, children)]
    return match.first_of([orders.migrated_products(spark, base), *later], "source_key")


def customer_map_after(plan: DataFrame) -> DataFrame:
    """``cust_key`` (source customer id as text) -> the customer that the plan matched or creates."""
    return planned_ids(plan, "customer", "cust_key", "target_customer_id")


def write_order_outputs(spark: SparkSession, base: str, plan: DataFrame, out: str, batch_id: str,
                        earlier: dict[str, DataFrame] | None = None, product_map: DataFrame | None = None) -> DataFrame:
    """Write the order plan, the target documents of created orders, their
    derived payments and invoices with a bundle row per order, and the
    failed orders to the quarantine with their reasons; return the written
    plan.  Order documents refer to the products and customers on the target
    and to those that the same run puts there (``product_map``, as of
    ``product_map_after``, and the ``earlier`` customer plan).  A
    payment or invoice is derived only where the source has none."""
    earlier = earlier or {}
    product_map = orders.migrated_products(spark, base) if product_map is None else product_map
    customer_map = (customer_map_after(earlier["customer"]) if "customer" in earlier
                    else order_documents.target_customer_map(spark, base))
    written = sinks.write_parquet(plan, f"{out}/plans/order", ["action"])
    docs = order_documents.build_documents(written, product_map, customer_map, batch_id)
    bundle, pay, inv = order_bundles(with_source_billing(spark, base, written))
    failed = written.filter(F.col("action") == "failed")
    record = [c for c in failed.columns if c != "action"]
    rejected = to_quarantine(failed, "order", order_failure_errors(), batch_id, operation="create", record_cols=record)
    sinks.side_by_side(
        spark,
        lambda: sinks.write_parquet(docs, f"{out}/orders/documents"),
        lambda: sinks.write_parquet(pay, f"{out}/orders/payments"),
        lambda: sinks.write_parquet(inv, f"{out}/orders/invoices"),
        lambda: sinks.write_parquet(bundle, f"{out}/orders/bundles"),
        lambda: sinks.append_parquet(rejected, f"{out}/quarantine", ["entity_type"]))
    return written


def write_retry_schedule(spark: SparkSession, out: str, batch_id: str) -> DataFrame:
    """When each dead-letter row of this run is retried (or marked final)."""
    q = read_quarantine(spark, f"{out}/quarantine").filter(F.col("batch_id") == batch_id)
    return sinks.write_parquet(
        deadletters.schedule(q).select("entity_type", "batch_id", "attempts", "decision", "new_attempts", "retry_at",
                                       "source_data"),
        f"{out}/retry_schedule")


def write_id_maps(written: dict[str, DataFrame], out: str, product_map: DataFrame | None = None) -> DataFrame:
    """``entity, source_id, target_id`` for every planned row that ends on
    the target (created rows get their deterministic id).  With ``product_map``
    (``product_map_after``), also the variant that an ordered product becomes."""
    maps = [ids.id_map(written[e].withColumn("source_id", F.col(SOURCE_ID[e]).cast("string")), e)
            for e in written]
    if product_map is not None:
        maps.append(product_map.select(F.lit("variant").alias("entity"), F.col("source_key").alias("source_id"),
                                       F.col("variant_id").alias("target_id")))
    return sinks.write_parquet(union_all(maps), f"{out}/id_maps", ["entity"])


# Reason of a failed row for entities whose failure has a single cause.
SINGLE_REASON = {
    "category": ("name", "category name is missing"),
    "invoice": ("grand_total", "invoice total is missing"),
    "payment": ("action", "payment failed"),
    "product": ("sku", "SKU is empty after cleaning"),
    "customer": ("email", "customer failed validation"),
    "address": ("address", "address failed validation"),
}


def failure_checks(spark: SparkSession, base: str, entities: Iterable[str]) -> dict[str, DataFrame]:
    """Per entity out of ``entities`` with a validation job: ``_key`` (source id as text) ->
    ``_failed``, the sorted names of the checks the row fails (at most a
    handful per row)."""
    def grouped(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(F.col(key).cast("string").alias("_key")).agg(
            F.array_sort(F.collect_set("check")).alias("_failed"))

    jobs = {"customer": (customers.customer_checks, "source_id"), "address": (customers.address_checks, "address_id"),
            "product": (products.product_validation, "product_id")}
    return {e: grouped(job(spark, base), key) for e, (job, key) in jobs.items() if e in entities}


def write_failed(written: dict[str, DataFrame], out: str, batch_id: str,
                 checks: dict[str, DataFrame] | None = None) -> None:
    """Failed rows of every plan but the order plan (whose failures carry
    their own reasons), with their record and the failed checks where a
    validation job names them, to the quarantine folder (appended,
    partitioned by entity type)."""
    frames = []
    for e, plan in written.items():
        if e == "order":
            continue
        failed = plan.filter(F.col("action") == "failed")
        record = [c for c in failed.columns if c != "action"]
        field, message = SINGLE_REASON[e]
        generic = F.array(error("validation", field, message))
        if checks and e in checks:
            failed = failed.join(checks[e], F.col(SOURCE_ID[e]).cast("string") == F.col("_key"), "left")
            err = F.coalesce(F.when(F.size("_failed") > 0, errors_from_checks(F.col("_failed"))), generic)
        else:
            err = generic
        frames.append(to_quarantine(failed, e, err, batch_id, operation="create", record_cols=record))
    if frames:
        sinks.append_parquet(union_all(frames), f"{out}/quarantine", ["entity_type"])


def write_entity_outputs(spark: SparkSession, base: str, written: dict[str, DataFrame], out: str, batch_id: str,
                         product_map: DataFrame | None = None) -> None:
    """What belongs to each written plan besides its rows: target documents of
    created and updated rows, counts of products by kind and of addresses per
    customer, and compact payment metadata per order.  Documents refer to what
    the target has and to what the other written plans put there
    (``product_map``, as of ``product_map_after``, for products)."""
    outputs: dict[str, DataFrame] = {}
    now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    if "category" in written:
        seo = tables.categories(spark, base, ["meta_title", "meta_description", "meta_keywords"])
        outputs["categories/documents"] = categories.build_category_documents(written["category"], seo)
    if "product" in written:
        category_map = categories.target_category_map(spark, base)
        if "category" in written:
            category_map = match.first_of([category_map, planned_ids(written["category"], "category", "source_key", "target_id")], "source_key")
        landed = (written["product"].filter(F.col("action").isin("create", "update"))
                  .select(F.col("source_id").alias("_landed"), F.coalesce("target_id", ids.target_id("product", F.col("source_id"))).alias("id")))
        docs = products.product_documents(spark, base, category_map=category_map, run_time=now, batch_id=batch_id)
        outputs["products/documents"] = docs.join(landed, F.col("source_id") == F.col("_landed")).drop("_landed")
        outputs["reports/product_stats"] = products.plan_stats(written["product"])
    if "address" in written:
        outputs["reports/address_stats"] = customers.address_counts(written["address"])
    if "invoice" in written:
        product_ids = (billing.target_product_ids(spark, base) if product_map is None
                       else product_map.select("source_key", F.col("target_product_id").alias("product_id")))
        outputs["invoices/documents"] = billing.build_invoice_documents(written["invoice"], product_ids)
    if "payment" in written:
        outputs["orders/payment_metadata"] = billing.payment_metadata(written["payment"])
        outputs["payments/documents"] = billing.build_payment_documents(written["payment"])
    sinks.side_by_side(spark, *[partial(sinks.write_parquet, df, f"{out}/{folder}") for folder, df in outputs.items()])


def migrate_all(spark: SparkSession, base: str, out: str | None = None, since=None) -> DataFrame:
    """Plan every entity in dependency order, write plans, documents, id maps,
    quarantine rows and the run report, and return the report's counts.

    ``out`` is a new folder for this run (default: a fresh folder under the
    session's checkpoint folder).  All orders are planned unless ``since``
    is given.
    """
    return run_all(spark, base, out or run_folder(spark, "migrate-all"), since)[1].filter(F.col("entity") != TOTAL).select(*REPORT_COLUMNS)


def run_all(spark: SparkSession, base: str, out: str, since=None) -> tuple[dict[str, DataFrame], DataFrame]:
    """The written plans and the report of a whole run; the report's last row
    sums up all entities."""
    batch = run_id()
    written, product_map = write_run(spark, base, since, out, batch)

    def failures() -> None:
        write_failed(written, out, batch, failure_checks(spark, base, written))
        write_retry_schedule(spark, out, batch)

    sinks.side_by_side(spark, lambda: write_entity_outputs(spark, base, written, out, batch, product_map), failures,
                       lambda: write_id_maps(written, out, product_map))
    counts = plan_counts(written)
    report = (counts.unionByName(total_counts(counts)).crossJoin(amount_migrated(written["order"]))
              .withColumn("amount_migrated", F.when(F.col("entity") == "order", F.col("amount_migrated")))
              .withColumn("batch_id", F.lit(batch)))
    return written, sinks.write_json_report(report, f"{out}/report")


def amount_migrated(order_plan: DataFrame) -> DataFrame:
    """One row: the value of the orders that a plan creates."""
    total = F.coalesce(F.sum(money.or_zero(F.col("grand_total"))), F.lit(0)).cast("decimal(38,2)")
    return bounded_broadcast(order_plan.filter(F.col("action") == "create").agg(total.alias("amount_migrated")), 1)


# Report row over all entities.
TOTAL = "total"


def total_counts(counts: DataFrame) -> DataFrame:
    """One report row that sums up all others; its rate comes from the sums."""
    sums = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in REPORT_COLUMNS[1:-1]])
    return sums.select(F.lit(TOTAL).alias("entity"), *REPORT_COLUMNS[1:-1], success_rate().alias("success_rate"))


def run_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run everything and return the last line of the report, the sums over all entities."""
    report = run_all(spark, base, out or run_folder(spark, "migrate-all"))[1]
    return report.filter(F.col("entity") == TOTAL).select(*REPORT_COLUMNS[1:])


def dry_run(spark: SparkSession, base: str, since=None) -> DataFrame:
    """The counts a full run would report; nothing is written."""
    return plan_counts(entity_plans(spark, base, since)).select(*REPORT_COLUMNS)


def recommendations(report: DataFrame) -> DataFrame:
    """``entity, advice`` rows for the report rows that call for advice:
    low success (< 90 %), high failure share (> 10 %), many skipped rows
    (> 5 %) and success below the 95 % target."""
    n = F.col("processed")
    rate = F.col("success_rate")
    advice = F.array_compact(F.array(
        F.when(rate < LOW_SUCCESS_RATE, F.lit("low_success")),
        F.when(F.col("failed") / n > HIGH_FAILURE_SHARE, F.lit("high_failure")),
        F.when(F.col("skipped") / n > MANY_SKIPPED_SHARE, F.lit("many_skipped")),
        F.when((rate >= LOW_SUCCESS_RATE) & (rate < TARGET_SUCCESS_RATE), F.lit("below_target")),
    ))
    return report.filter(n > 0).select("entity", F.explode(advice).alias("advice"))


def run_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Advice lines for the counts of a full run."""
    return recommendations(dry_run(spark, base))


def mapped_count(spark: SparkSession, base: str, since=None) -> DataFrame:
    """Number of source ids a full run maps to a target id, per entity
    (created, updated and skipped-as-existing rows; nothing is written)."""
    plans = entity_plans(spark, base, since)
    maps = [ids.id_map(plans[e].withColumn("source_id", F.col(SOURCE_ID[e]).cast("string")), e)
            for e in ENTITY_ORDER]
    return union_all(maps).groupBy("entity").agg(F.count(F.lit(1)).alias("mapped"))


# ---------------------------------------------------------------- orders, invoices, payments


def order_map_with_created(order_plan: DataFrame, target_orders: DataFrame) -> DataFrame:
    """Migrated orders (``order_key`` -> ``target_order_id``): those already on
    the target, plus those this run creates, under their deterministic id."""
    existing = billing.migrated_orders(target_orders)
    created = order_plan.filter(F.col("action") == "create").select(
        F.col("entity_id").cast("string").alias("order_key"),
        ids.target_id("order", F.col("entity_id")).alias("target_order_id"))
    return existing.unionByName(created.join(existing.select("order_key"), "order_key", "left_anti"))


def _entity_action_totals(plan: DataFrame, entity: str, amount: Column) -> DataFrame:
    return plan.groupBy("action").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(money.or_zero(amount)), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    ).select(F.lit(entity).alias("entity"), "action", "rows", "amount")


def full_order_migration(spark: SparkSession, base: str, since=orders.DEFAULT_SINCE,
                         out: str | None = None) -> DataFrame:
    """Orders from ``since``, then invoices and payments of migrated orders
    (orders created by this run included): write the three plans, check a
    sample of migrated orders, and report rows and amounts per entity and
    action.  When no order is created or skipped, the report holds only the
    order rows."""
    out = out or run_folder(spark, "order-migration")
    batch = run_id()
    order_plan = write_order_outputs(spark, base, orders.order_plan(spark, base, since), out, batch)
    target = tables.target(spark, base, "dest_orders", ["id", "metadata"])
    omap = order_map_with_created(order_plan, target)
    inv = sinks.write_parquet(billing.invoice_plan(spark, base, omap), f"{out}/plans/invoice", ["action"])
    pay = sinks.write_parquet(billing.payment_plan(spark, base, omap), f"{out}/plans/payment", ["action"])
    written = {"order": order_plan, "invoice": inv.withColumnRenamed("target_invoice_id", "target_id"),
               "payment": pay.withColumnRenamed("target_payment_id", "target_id")}
    write_id_maps(written, out)
    write_failed(written, out, batch)
    write_retry_schedule(spark, out, batch)
    sinks.write_parquet(billing.payment_metadata(pay), f"{out}/orders/payment_metadata")
    sinks.write_parquet(billing.migration_validation(spark, base), f"{out}/validation")

    order_rows = _entity_action_totals(order_plan, "order", F.col("grand_total"))
    later = union_all([_entity_action_totals(inv, "invoice", F.col("amount")),
                       _entity_action_totals(pay, "payment", F.col("amount_paid"))])
    migrated = order_plan.agg(F.count_if(F.col("action").isin("create", "skip")).alias("_migrated"))
    later = (later.crossJoin(bounded_broadcast(migrated, 1)).filter(F.col("_migrated") > 0).drop("_migrated"))
    report = order_rows.unionByName(later).withColumn("batch_id", F.lit(batch))
    return sinks.write_json_report(report, f"{out}/report").select("entity", "action", "rows", "amount")


def with_source_billing(spark: SparkSession, base: str, order_plan: DataFrame) -> DataFrame:
    """The created orders of a plan, with whether the source has payments and invoices of each."""
    created = order_plan.filter(F.col("action") == "create")
    for name, table in (("has_payment", tables.payments), ("has_invoice", tables.invoices)):
        known = table(spark, base, ["order_id"]).select(F.col("order_id").alias("entity_id")).distinct().withColumn(name, F.lit(True))
        created = created.join(known, "entity_id", "left").withColumn(name, F.coalesce(name, F.lit(False)))
    return created


def order_bundles(created: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Created orders (``with_source_billing``) with their derived payment and
    invoice, as three frames: orders, payments and invoices.  Each is derived
    only where the source has none of its own.  A payment or invoice that
    cannot be derived is recorded on the order's bundle row with a reason; the
    order itself stays planned for creation."""
    created = created.withColumn("target_order_id", ids.target_id("order", F.col("entity_id")))
    pay = created.filter(~F.col("has_payment") & F.col("payment").isNotNull()).select(
        "entity_id", "target_order_id",
        ids.target_id("payment", F.concat(F.lit("of-order:"), "entity_id")).alias("payment_id"),
        F.col("payment.method").alias("method"),
        orders.payment_status_from_order(F.col("status")).alias("status"),
        money.or_zero(F.col("grand_total")).alias("amount"),
        F.col("payment.last_trans_id").alias("transaction_id"))
    invoiceable = F.col("status").isin("complete", "processing", "closed")
    inv = created.filter(~F.col("has_invoice") & invoiceable).select(
        "entity_id", "target_order_id",
        ids.target_id("invoice", F.concat(F.lit("of-order:"), "entity_id")).alias("invoice_id"),
        F.concat(F.lit("INV-"), F.col("increment_id")).alias("invoice_number"),
        F.lit("posted").alias("status"),
        money.or_zero(F.col("grand_total")).alias("amount"),
        F.size("items").alias("line_count"))
    payment_outcome = (F.when(F.col("has_payment"), F.lit("from the source's payments"))
                       .when(F.col("payment").isNull(), F.lit("failed: order has no payment"))
                       .when(F.col("payment.last_trans_id").isNull(), F.lit("created without transaction id"))
                       .otherwise(F.lit("created")))
    invoice_outcome = (F.when(F.col("has_invoice"), F.lit("from the source's invoices"))
                       .when(invoiceable, F.lit("created")).otherwise(F.lit("not invoiceable: status")))
    bundle = created.select("entity_id", "increment_id", "target_order_id", F.lit("create").alias("order_action"),
                            payment_outcome.alias("payment_outcome"), invoice_outcome.alias("invoice_outcome"))
    return bundle, pay, inv


def order_bundle(spark: SparkSession, base: str, since=None, out: str | None = None) -> DataFrame:
    """Write every created order with its derived payment and invoice; return
    one bundle row per created order with the outcome of each part."""
    out = out or run_folder(spark, "order-bundle")
    plan = sinks.write_parquet(orders.order_plan(spark, base, since), f"{out}/plans/order", ["action"])
    bundle, pay, inv = order_bundles(with_source_billing(spark, base, plan))
    sinks.write_parquet(pay, f"{out}/payments")
    sinks.write_parquet(inv, f"{out}/invoices")
    return sinks.write_parquet(bundle, f"{out}/orders")



# ---------------------------------------------------------------- reference SQL


def _counts_sql(entity: str, plan_sql: str) -> str:
    return f"""
SELECT '{entity}' AS entity, count(*) AS processed,
  count(*) FILTER (WHERE action = 'create') AS created,
  count(*) FILTER (WHERE action = 'update') AS updated,
  count(*) FILTER (WHERE action IN ('skip', 'skipped', 'duplicate', 'no_customer')) AS skipped,
  count(*) FILTER (WHERE action = 'failed') AS failed,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE action IN ('create', 'update')) * 100.0 / count(*)
       ELSE 0.0 END AS success_rate
FROM ({plan_sql}) p"""


_EXISTING_TMAP_SQL = """tmap AS (SELECT metadata['source_order_id'] AS k, min(id) AS tid FROM dest_orders
         WHERE metadata['source_order_id'] IS NOT NULL GROUP BY 1),"""

_TMAP_WITH_CREATED_SQL = """tmap AS (SELECT k, min(tid) AS tid FROM (
  SELECT metadata['source_order_id'] AS k, id AS tid FROM dest_orders WHERE metadata['source_order_id'] IS NOT NULL
  UNION ALL
  SELECT CAST(entity_id AS VARCHAR), 'created-' || CAST(entity_id AS VARCHAR) FROM created_orders
  WHERE CAST(entity_id AS VARCHAR) NOT IN
        (SELECT metadata['source_order_id'] FROM dest_orders WHERE metadata['source_order_id'] IS NOT NULL)
) GROUP BY k),"""


def _with_created_orders(sql: str) -> str:
    assert _EXISTING_TMAP_SQL in sql
    return sql.replace(_EXISTING_TMAP_SQL, _TMAP_WITH_CREATED_SQL)


# Orders that a run over all orders creates.
_CREATED_ORDERS_SQL = f"SELECT entity_id FROM ({orders.order_sync_sql(None)}) WHERE action = 'create'"

# The address plan, with the customers that the customer plan creates on the target.
_ADDRESSES_WITH_CREATED_SQL = f"WITH {customers.CUSTOMER_PLAN_SQL}," + customers.ADDRESS_SYNC_SQL.strip()[4:].replace(
    customers.TARGET_EMAILS_SQL, f"""
tc AS (SELECT k, min(tid) AS tid FROM (
  SELECT lower({orders.strip_sql('email')}) AS k, id AS tid FROM dest_customers WHERE email IS NOT NULL
  UNION ALL SELECT email, 'created' FROM plan WHERE action = 'create') GROUP BY k),""")

PLAN_SQL = {
    "category": categories.CATEGORY_SYNC_SQL,
    "product": products.PRODUCT_SYNC_SQL,
    "customer": customers.CUSTOMER_SYNC_SQL,
    "address": _ADDRESSES_WITH_CREATED_SQL,
    "order": orders.order_sync_sql(None),
    "invoice": f"WITH created_orders AS ({_CREATED_ORDERS_SQL}), {_with_created_orders(billing.INVOICE_SYNC_SQL).strip()[4:]}",
    "payment": f"WITH created_orders AS ({_CREATED_ORDERS_SQL}), {_with_created_orders(billing.PAYMENT_SYNC_SQL).strip()[4:]}",
}

# Per-entity counts of a run over all orders.
MIGRATE_ALL_SQL = "\nUNION ALL\n".join(_counts_sql(e, PLAN_SQL[e]) for e in ENTITY_ORDER)

DRY_RUN_SQL = MIGRATE_ALL_SQL

RUN_TOTALS_SQL = f"""
SELECT sum(processed) AS processed, sum(created) AS created, sum(updated) AS updated, sum(skipped) AS skipped, sum(failed) AS failed,
  CASE WHEN sum(processed) > 0 THEN (sum(created) + sum(updated)) * 100.0 / sum(processed) ELSE 0.0 END AS success_rate
FROM ({MIGRATE_ALL_SQL})
"""

RUN_RECOMMENDATIONS_SQL = f"""
WITH r AS ({MIGRATE_ALL_SQL})
SELECT entity, 'low_success' AS advice FROM r WHERE processed > 0 AND success_rate < {LOW_SUCCESS_RATE}
UNION ALL SELECT entity, 'high_failure' FROM r WHERE processed > 0 AND failed / processed > {HIGH_FAILURE_SHARE}
UNION ALL SELECT entity, 'many_skipped' FROM r WHERE processed > 0 AND skipped / processed > {MANY_SKIPPED_SHARE}
UNION ALL SELECT entity, 'below_target' FROM r
  WHERE processed > 0 AND success_rate >= {LOW_SUCCESS_RATE} AND success_rate < {TARGET_SUCCESS_RATE}
"""

# Rows and amounts per entity and action of an order run from the default
# lower bound, invoices and payments of created orders included.
FULL_ORDER_MIGRATION_SQL = f"""
WITH {orders.LATEST_ORDERS_SQL},
oplan AS (SELECT * FROM ({orders.order_sync_sql(orders.DEFAULT_SINCE)})),
created_orders AS (SELECT entity_id FROM oplan WHERE action = 'create'),
iplan AS (SELECT * FROM ({_with_created_orders(billing.INVOICE_SYNC_SQL)})),
pplan AS (SELECT * FROM ({_with_created_orders(billing.PAYMENT_SYNC_SQL)})),
o AS (SELECT 'order' AS entity, p.action, count(*) AS rows,
             CAST(sum(COALESCE(l.grand_total, 0)) AS DECIMAL(38,2)) AS amount
      FROM oplan p JOIN latest_orders l ON l.entity_id = p.entity_id GROUP BY p.action),
i AS (SELECT 'invoice' AS entity, action, count(*) AS rows, CAST(sum(COALESCE(amount, 0)) AS DECIMAL(38,2)) AS amount
      FROM iplan GROUP BY action),
y AS (SELECT 'payment' AS entity, p.action, count(*) AS rows,
             CAST(sum(COALESCE(s.amount_paid, 0)) AS DECIMAL(38,2)) AS amount
      FROM pplan p JOIN shop_payments s ON s.entity_id = p.entity_id GROUP BY p.action)
SELECT * FROM o
UNION ALL
SELECT * FROM (SELECT * FROM i UNION ALL SELECT * FROM y)
WHERE EXISTS (SELECT 1 FROM oplan WHERE action IN ('create', 'skip'))
"""


MAPPED_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, count(*) AS mapped FROM ({PLAN_SQL[e]}) p WHERE action IN ('create', 'update', 'skip') "
    f"HAVING count(*) > 0"
    for e in ENTITY_ORDER)


def latest_reports(spark: SparkSession, runs_root: str) -> DataFrame:
    """The newest run report per kind of run under ``runs_root``, whose run
    folders are named ``<kind>-<UTC stamp>-<id>`` (as run folders are made):
    every report row of the newest run of each kind, with ``kind`` and
    ``run``."""
    r = spark.read.json(f"{runs_root.rstrip('/')}/*/report")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/report/[^/]*$", 1)
    tagged = (r.select("*", folder.alias("run"))
              .withColumn("kind", F.regexp_extract("run", r"^(.*)-(\d{8}T\d{6})-[0-9a-f]+$", 1))
              .withColumn("_stamp", F.regexp_extract("run", r"^(.*)-(\d{8}T\d{6})-[0-9a-f]+$", 2)))
    newest = tagged.groupBy("kind").agg(F.max(F.struct("_stamp", "run")).alias("_n")).select(
        "kind", F.col("_n.run").alias("_newest"))
    return tagged.join(newest, "kind").filter(F.col("run") == F.col("_newest")).drop("_newest", "_stamp")
