"""The target's tables once a plan is applied.

A plan is applied by writing a new table; the old one stays as it is and can still be read.
Created rows get their deterministic id and record their source id, so planning again with
the new table as the target creates nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.functions import enums
from shopshift.functions.text import clean_sku, html_to_lines, is_blank, slugify, strip
from shopshift.operators import ids
from shopshift.operators.match import as_text, text_map
from shopshift.plans import billing, categories, customers, order_documents, orders, products, run
from shopshift.plans.categories import CATALOG_ROOT, descendants, handle_source
from shopshift.session import ensure_checkpoint_dir, run_folder
from shopshift.sources import sinks, tables


def landed(plan: DataFrame, entity: str, key: str = "source_id") -> DataFrame:
    """The rows of a plan that end on the target, with their target ``id``."""
    return plan.filter(F.col("action").isin("create", "update")).withColumn(
        "id", F.coalesce("target_id", ids.target_id(entity, F.col(key))))


def one_per_target(rows: DataFrame, target: DataFrame, values: list[str], prefer: Column | None = None) -> DataFrame:
    """One of the plan rows that land on one target row: the one whose source id the target
    row records, else one that ``prefer`` holds for, else the one with the largest source id."""
    held = target.select("id", F.col("metadata").getItem("source_id").alias("_held"), F.struct(*target.columns).alias("_old"))
    own = F.coalesce(as_text("source_id") == F.col("_held"), F.lit(False))
    rank = F.struct(own, F.coalesce(prefer if prefer is not None else F.lit(False), F.lit(False)), F.col("source_id"))
    return (rows.join(held, "id", "left").groupBy("id").agg(F.max_by(F.struct(*values), rank).alias("new")))


def with_entries(old: Column, new: Column) -> Column:
    """A map with the entries of ``new`` in place of those of ``old``."""
    kept = F.map_filter(F.coalesce(old, F.create_map().cast("map<string,string>")), lambda k, _: ~F.map_contains_key(new, k))
    return F.map_concat(kept, new)


# ---------------------------------------------------------------- categories


def looping(nodes: DataFrame) -> DataFrame:
    """The ids of ``nodes`` (id, parent) that are their own ancestors.

    What no root reaches is in a loop or below one.  After as many steps up as there are such
    nodes, every walk is inside a loop, and the places reached are all that loops consist of.
    """
    edges = nodes.select("id", F.col("parent").alias("parent_id"))
    known = nodes.select(F.col("id").alias("known"))
    roots = edges.join(known, edges.parent_id == known.known, "left").filter(F.col("known").isNull()).select("id")
    rest = nodes.select("id", "parent").join(descendants(edges, roots), "id", "left_anti").checkpoint()
    for _ in range(rest.count().bit_length()):
        above = rest.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
        rest = rest.join(above, "parent").select("id", F.col("above").alias("parent")).checkpoint()
    return rest.select(F.col("parent").alias("id")).distinct()


def without_new_loops(rows: DataFrame) -> DataFrame:
    """Give updated rows (id, parent, old_parent, updated) their old parent back where the new
    one would make them their own ancestors."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    while True:
        back = (looping(rows).join(rows.filter(F.col("updated") & ~F.col("parent").eqNullSafe(F.col("old_parent"))), "id")
                .select("id", F.lit(True).alias("back")).checkpoint())
        if back.isEmpty():
            return rows
        rows = (rows.join(back, "id", "left").withColumn("parent", F.when(F.col("back"), F.col("old_parent")).otherwise(F.col("parent")))
                .drop("back").checkpoint())


def apply_category_plan(plan: DataFrame, target: DataFrame) -> DataFrame:
    """The target categories after the category plan, with all their columns.

    A parent is the target category that the plan gives the source parent.  When several
    source categories update one target category, it takes all values from the one it
    records, else from one with its name.
    """
    rows = landed(plan, "category")
    parents = rows.select(F.col("source_id").alias("_source"), F.col("id").alias("parent"))
    rows = (rows.join(parents, (F.col("parent_id") == F.col("_source")) & (F.col("parent_id") != CATALOG_ROOT), "left")
            .select("id", "source_id", strip("name").alias("name"), "handle", html_to_lines(F.col("description")).alias("description"),
                    "is_active", (~F.col("include_in_menu")).alias("is_internal"), "parent"))
    new = one_per_target(rows, target, rows.columns[1:], F.col("name") == F.col("_old.name"))
    both = target.withColumn("_there", F.lit(True)).join(new, "id", "full")
    parent = F.when(F.col("new").isNotNull(), F.col("new.parent")).otherwise(F.col("parent_category_id"))
    tree = without_new_loops(both.select("id", parent.alias("parent"), F.col("parent_category_id").alias("old_parent"),
                                         (F.col("new").isNotNull() & F.col("_there").isNotNull()).alias("updated")))
    value = lambda c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
    # A category keeps the source id that it records.
    source = F.when(F.col("new").isNotNull(), F.coalesce(F.col("metadata").getItem("source_id"), as_text("new.source_id")))
    return both.join(tree.select("id", F.col("parent").alias("_parent")), "id").select(
        "id", value("name"), value("handle"), value("description"), value("is_active"), value("is_internal"),
        F.col("_parent").alias("parent_category_id"), with_entries(F.col("metadata"), text_map({"source_id": source})).alias("metadata"))


def category_upsert_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the target categories as they are after the category plan, and return them."""
    after = apply_category_plan(categories.category_plan(spark, base), tables.target(spark, base, "dest_categories"))
    path = tables.table_path(out or run_folder(spark, "categories"), "dest_categories")
    return sinks.write_parquet(after, path).select("id", "name", "handle", "is_active", "is_internal", "parent_category_id")


# ---------------------------------------------------------------- products


def planned_variants(spark: SparkSession, base: str) -> DataFrame:
    """``source_id, variants``: the variants that each product has on the target, by clean SKU:
    its usable children, or the product itself."""
    p = tables.products(spark, base, ["sku", "type_id", "name", "custom_attributes", "extension_attributes"])
    variant = lambda key: F.struct(ids.target_id("variant", F.col(key)).alias("id"), F.coalesce(strip("name"), F.lit("Variant")).alias("title"),
                                   F.coalesce(clean_sku(F.col("sku")), F.lit("")).alias("sku"))
    children = products.variants(spark, base, p).select(F.col("parent_id").alias("id"), "child_id")
    own = p.select(F.col("id").alias("child_id"), variant("id").alias("variant"))
    of_parent = (children.join(own, "child_id").groupBy("id")
                 .agg(F.array_sort(F.collect_list(F.struct("child_id", "variant"))).alias("kept")))
    return p.join(of_parent, "id", "left").select(
        F.col("id").alias("source_id"), F.coalesce(F.transform("kept", lambda k: k["variant"]), F.array(variant("id"))).alias("variants"))


def apply_product_plan(plan: DataFrame, variants: DataFrame, target: DataFrame, run_time: str, batch_id: str) -> DataFrame:
    """The target products after the product plan, with all their columns.

    Updated products keep their variants and gain those of ``variants`` (``planned_variants``)
    whose SKU none of theirs has once cleaned.  An empty name or handle leaves the old one.
    """
    rows = landed(plan, "product").withColumn("handle", slugify(handle_source(F.col("url_key"), F.col("name"))))
    new = one_per_target(rows, target, ["source_id", "name", "handle", "status", "type_id", "created_at", "updated_at"])
    gained = (rows.select("id", "source_id").join(variants, "source_id").groupBy("id")
              .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("source_id", F.col("variants").alias("v")))), lambda s: s["v"])).alias("gained")))
    none = F.array().cast(target.schema["variants"].dataType)
    both = (target.join(new, "id", "full").join(gained, "id", "left")
            .withColumns({"variants": F.coalesce("variants", none), "gained": F.coalesce("gained", none)}))
    had = F.transform("variants", lambda v: F.coalesce(clean_sku(v["sku"]), F.lit("")))
    first = F.filter("gained", lambda v, k: ~F.array_contains("_had", v["sku"])
                     & ~F.exists(F.slice("gained", F.lit(1), k), lambda before: before["sku"] == v["sku"]))
    touched = F.col("new").isNotNull()
    meta = text_map({f"source_{c}": F.col(f"new.{c if c != 'id' else 'source_id'}") for c in ("id", "created_at", "updated_at")}
                    | {"source_type": F.col("new.type_id"), "migrated_at": F.when(touched, F.lit(run_time)),
                       "migration_batch_id": F.when(touched, F.lit(batch_id))})
    title = F.when(~is_blank(F.col("new.name")), strip(F.col("new.name")))
    return both.withColumn("_had", had).select(
        "id", F.coalesce(title, "title", F.lit("")).alias("title"), F.coalesce("new.handle", "handle").alias("handle"),
        F.when(touched, F.when(F.col("new.status") == 1, F.lit("published")).otherwise(F.lit("draft"))).otherwise(F.col("status")).alias("status"),
        F.concat("variants", first).alias("variants"), with_entries(F.col("metadata"), meta).alias("metadata"))


def product_upsert_apply(spark: SparkSession, base: str, out: str | None = None, batch_id: str = "") -> DataFrame:
    """Write the target products as they are after the product plan; return them with their SKUs."""
    now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    out = out or run_folder(spark, "products")
    after = apply_product_plan(products.product_plan(spark, base), planned_variants(spark, base),
                               tables.target(spark, base, "dest_products"), now, batch_id or out.rsplit("/", 1)[-1])
    skus = F.array_sort(F.array_distinct(F.filter("variants.sku", lambda s: s.isNotNull() & (s != ""))))
    return (sinks.write_parquet(after, tables.table_path(out, "dest_products"))
            .select("id", "title", "handle", "status", F.array_join(skus, "|").alias("skus")))


# ---------------------------------------------------------------- orders


def apply_order_plans(documents: DataFrame, invoices: DataFrame, payments: DataFrame, target: DataFrame) -> DataFrame:
    """The target orders after the order, invoice and payment plans, with all their columns.

    ``documents`` are the created orders; ``invoices`` (target_order_id, id, invoice_number, status,
    amount, metadata) and ``payments`` (target_order_id, id, provider_id, amount, transaction_id)
    are added to the order that they name, old or new.
    """
    def lists(rows: DataFrame, name: str) -> DataFrame:
        fields = target.schema[name].dataType.elementType.names
        by_id = lambda a, b: F.when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0)
        return rows.groupBy(F.col("target_order_id").alias("id")).agg(
            F.array_sort(F.collect_list(F.struct(*fields)), by_id).alias(f"new_{name}"))

    created = documents.select("id", "status", "customer_id", "email", "total", "created_at", "metadata")
    every = target.unionByName(created, allowMissingColumns=True)
    every = every.join(lists(invoices, "invoices"), "id", "left").join(lists(payments, "payments"), "id", "left")

    def both(name: str) -> Column:
        none = F.array().cast(target.schema[name].dataType)
        return F.concat(F.coalesce(name, none), F.coalesce(F.col(f"new_{name}").cast(target.schema[name].dataType), none))

    return every.withColumns({n: both(n) for n in ("invoices", "payments")}).select(*target.columns)


def order_upsert_apply(spark: SparkSession, base: str, out: str | None = None, batch_id: str = "") -> DataFrame:
    """Run the order, invoice and payment plans and write the target orders as they are then.

    Returns each order with its number of invoices and payments and the sum invoiced.  A
    created order takes its invoices and payments from the source, and only where there is
    none from the order itself.
    """
    out = out or run_folder(spark, "orders")
    used = ("customer", "order", "invoice", "payment")

    def keep(entity: str, plan: DataFrame, earlier: dict[str, DataFrame]) -> DataFrame:
        return sinks.write_parquet(plan, f"{out}/plans/{entity}", ["action"]) if entity in used else plan

    plans = run.entity_plans(spark, base, keep=keep)
    documents = order_documents.build_documents(plans["order"], None, run.customer_map_after(plans["customer"]), batch_id or out.rsplit("/", 1)[-1])
    _, derived_payments, derived_invoices = run.order_bundles(run.with_source_billing(spark, base, plans["order"]))
    no_map = F.create_map().cast("map<string,string>")
    invoices = (billing.build_invoice_documents(plans["invoice"], None)
                .select("target_order_id", ids.target_id("invoice", F.col("entity_id")).alias("id"), "invoice_number", "status", "amount", "metadata")
                .unionByName(derived_invoices.select("target_order_id", F.col("invoice_id").alias("id"), "invoice_number", "status", "amount",
                                                     no_map.alias("metadata"))))
    payments = (billing.build_payment_documents(plans["payment"])
                .select("target_order_id", ids.target_id("payment", F.col("entity_id")).alias("id"), "provider_id", "amount", "transaction_id")
                .unionByName(derived_payments.select("target_order_id", F.col("payment_id").alias("id"),
                                                     enums.payment_provider(F.col("method")).alias("provider_id"), "amount", "transaction_id")))
    after = apply_order_plans(documents, invoices, payments, tables.target(spark, base, "dest_orders"))
    zero = F.lit(0).cast("decimal(38,2)")
    return sinks.write_parquet(after, tables.table_path(out, "dest_orders")).select(
        "id", "status", "customer_id", "total", F.size("invoices").cast("bigint").alias("invoices"), F.size("payments").cast("bigint").alias("payments"),
        F.aggregate("invoices", zero, lambda total, i: (total + F.coalesce(i["amount"], zero)).cast("decimal(38,2)")).alias("invoiced"))


# Orders of the target and those that a run over all orders creates, by the key that the invoice and payment plans give them.
ORDER_UPSERT_APPLY_SQL = f"""
WITH {orders.LATEST_ORDERS_SQL},
cust AS (SELECT source_id, COALESCE(target_id, 'cus_' || sha256('customer:' || CAST(source_id AS VARCHAR))) AS id
         FROM ({customers.CUSTOMER_SYNC_SQL}) WHERE action IN ('create', 'update')),
made AS (SELECT entity_id, target_status FROM ({orders.order_sync_sql(None)}) WHERE action = 'create'),
every AS (
  SELECT id, id AS k, status, customer_id, total, len(invoices) AS ni, len(payments) AS np,
    COALESCE(list_sum(list_transform(invoices, lambda i: COALESCE(i.amount, 0))), 0) AS amount FROM dest_orders
  UNION ALL
  SELECT 'order_' || sha256('order:' || CAST(m.entity_id AS VARCHAR)), 'created-' || CAST(m.entity_id AS VARCHAR), m.target_status, cust.id, t.total,
    CAST(own_invoice AS INTEGER), CAST(o.payment IS NOT NULL AND m.entity_id NOT IN (SELECT order_id FROM shop_payments) AS INTEGER),
    CASE WHEN own_invoice THEN COALESCE(o.grand_total, 0) ELSE 0 END
  FROM made m JOIN (SELECT *, status IN ('complete', 'processing', 'closed') AND entity_id NOT IN (SELECT order_id FROM shop_invoices) AS own_invoice
                    FROM latest_orders) o ON o.entity_id = m.entity_id
  JOIN ({orders.ORDER_TOTAL_REBUILD_SQL}) t ON t.entity_id = m.entity_id LEFT JOIN cust ON cust.source_id = o.customer_id
),
i AS (SELECT target_order_id AS k, count(*) AS n, sum(COALESCE(amount, 0)) AS amount FROM ({run.PLAN_SQL['invoice']}) WHERE action = 'create' GROUP BY 1),
p AS (SELECT target_order_id AS k, count(*) AS n FROM ({run.PLAN_SQL['payment']}) WHERE action = 'create' GROUP BY 1)
SELECT e.id, e.status, e.customer_id, e.total, e.ni + COALESCE(i.n, 0) AS invoices, e.np + COALESCE(p.n, 0) AS payments,
  CAST(e.amount + COALESCE(i.amount, 0) AS DECIMAL(38,2)) AS invoiced
FROM every e LEFT JOIN i ON i.k = e.k LEFT JOIN p ON p.k = e.k
"""
