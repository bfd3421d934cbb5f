"""Loads into a shop that holds nothing yet, in one run or in several."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.operators import ids
from shopshift.operators.match import as_text, unique_lookup
from shopshift.operators.stats import union_all
from shopshift.plans import categories, customers, order_documents, orders, products, run
from shopshift.plans.categories import CATALOG_ROOT
from shopshift.session import run_folder
from shopshift.sources import sinks, tables


def references(spark: SparkSession, base: str, written: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str]]]:
    """Per link between entities: one row per reference, with the source id referred to as text
    (``ref``), and the entities of the id maps that may hold it."""
    def created(entity: str) -> DataFrame:
        return written[entity].filter(F.col("action") == "create")

    new_products = created("product").select(F.col("source_id").alias("id"))
    p = tables.products(spark, base, ["category_ids", "extension_attributes"]).join(new_products, "id", "left_semi")
    found = {
        "category_parent": (created("category").filter(F.col("parent_id") != CATALOG_ROOT).select("parent_id"), ["category"]),
        "product_category": (p.select("id", F.explode(F.array_distinct(products.source_category_ids())).alias("category")).select("category"), ["category"]),
        "order_customer": (created("order").select("customer_id"), ["customer"]),
        "order_line": (created("order").select(F.explode("items.product_id").alias("product_id")), ["product", "variant"]),
        "invoice_order": (tables.invoices(spark, base, ["order_id"]).select("order_id"), ["order"]),
        "payment_order": (tables.payments(spark, base, ["order_id"]).select("order_id"), ["order"]),
    }
    return {link: (rows.select(as_text(rows.columns[0]).alias("ref")).filter("ref is not null"), held) for link, (rows, held) in found.items()}


def empty_target_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the whole source into an empty shop, and count per link between entities how many
    references there are and how many refer to a row that this run created.

    References are counted by id before they are joined, so an id that a large part of all
    rows refers to is one row.
    """
    out = out or run_folder(spark, "first-load")
    shops = tables.with_empty_target(spark, base, f"{out}/empty")
    written, _ = run.run_all(spark, shops, out)
    known = ids.load_id_map(spark, f"{out}/id_maps")
    counts = []
    for link, (refs, held) in references(spark, shops, written).items():
        there = known.filter(F.col("entity").isin(*held)).select(F.col("source_id").alias("ref")).distinct().withColumn("there", F.lit(True))
        n = F.coalesce(F.sum("n"), F.lit(0))
        counts.append(refs.groupBy("ref").agg(F.count("*").alias("n")).join(there, "ref", "left").agg(
            n.alias("references"), F.coalesce(F.sum(F.when(F.col("there"), F.col("n"))), F.lit(0)).alias("linked"))
            .select(F.lit(link).alias("link"), "references", "linked", (F.col("references") - F.col("linked")).alias("missing")))
    return sinks.write_parquet(union_all(counts), f"{out}/references")


def save_id_maps(spark: SparkSession, base: str, out: str) -> None:
    """Plan customers and products and save where they are on the target, for later runs."""
    plans = {"customer": customers.customer_plan(spark, base), "product": products.product_plan(spark, base)}
    written = {e: sinks.write_parquet(p, f"{out}/plans/{e}", ["action"]) for e, p in plans.items()}
    run.write_id_maps(written, out, run.product_map_after(spark, base, written["product"]))


def order_load(spark: SparkSession, base: str, id_maps: str, out: str) -> DataFrame:
    """Load all orders with the customers and products that saved id maps hold.

    Returns each created order with its customer and how many of its lines are linked.
    Without saved maps orders load all the same, without links.
    """
    plan = sinks.write_parquet(orders.order_plan(spark, base, None), f"{out}/plans/order", ["action"])
    key = lambda entity, name, value: unique_lookup(ids.load_id_map(spark, id_maps, entity), "source_id", "target_id", name, value)
    documents = order_documents.build_documents(plan, key("variant", "source_key", "variant_id"),
                                                key("customer", "cust_key", "target_customer_id"), out.rsplit("/", 1)[-1])
    documents = sinks.write_parquet(documents, f"{out}/orders/documents")
    lines = plan.filter(F.col("action") == "create").select("entity_id", F.size("items").cast("bigint").alias("lines"))
    return documents.join(lines, "entity_id").select("entity_id", "customer_id", "lines", F.size("items").cast("bigint").alias("linked_lines"))


def resumed_order_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load an empty shop in two runs: customers and products first, then the orders, which find
    both through the id maps that the first run saved."""
    out = out or run_folder(spark, "resumed-load")
    shops = tables.with_empty_target(spark, base, f"{out}/empty")
    save_id_maps(spark, shops, f"{out}/first")
    return order_load(spark, shops, f"{out}/first/id_maps", f"{out}/second")


_EMPTY_SQL = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE false)" for t in tables.TARGET_TABLES)

# What the customer, product and order plans create on an empty target.
_CREATED_SQL = f"""
{_EMPTY_SQL},
cu AS (SELECT source_id AS id FROM ({customers.CUSTOMER_SYNC_SQL}) WHERE action = 'create'),
new_products AS (SELECT source_id AS id FROM ({products.PRODUCT_SYNC_SQL}) WHERE action = 'create'),
pr AS (SELECT id FROM new_products UNION SELECT child_id FROM ({products.PRODUCT_VARIANTS_SQL}) WHERE parent_id IN (SELECT id FROM new_products)),
{orders.LATEST_ORDERS_SQL},
o AS (SELECT * FROM latest_orders WHERE entity_id IN (SELECT entity_id FROM ({orders.order_sync_sql(None)}) WHERE action = 'create'))"""

EMPTY_TARGET_LOAD_SQL = f"""
WITH {_CREATED_SQL}, {products.LATEST_PRODUCTS_SQL},
ca AS (SELECT source_id AS id FROM ({categories.CATEGORY_SYNC_SQL}) WHERE action = 'create'),
refs AS (
  SELECT 'category_parent' AS link, parent_id IN (SELECT id FROM ca) AS there FROM (SELECT DISTINCT id, parent_id FROM catalog_categories)
    WHERE id IN (SELECT id FROM ca) AND parent_id <> {CATALOG_ROOT}
  UNION ALL SELECT 'product_category', c IN (SELECT id FROM ca) FROM (
    SELECT DISTINCT id, unnest(COALESCE(category_ids, list_transform(extension_attributes.category_links, lambda l: l.category_id))) AS c FROM lp
    WHERE id IN (SELECT id FROM new_products)) WHERE c IS NOT NULL
  UNION ALL SELECT 'order_customer', customer_id IN (SELECT id FROM cu) FROM o WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'order_line', p IN (SELECT id FROM pr) FROM (SELECT unnest(items).product_id AS p FROM o) WHERE p IS NOT NULL
  UNION ALL SELECT 'invoice_order', order_id IN (SELECT entity_id FROM o) FROM (SELECT DISTINCT entity_id, order_id FROM shop_invoices)
  UNION ALL SELECT 'payment_order', order_id IN (SELECT entity_id FROM o) FROM (SELECT DISTINCT entity_id, order_id FROM shop_payments)
)
SELECT link, count(*) AS "references", count(*) FILTER (WHERE there) AS linked, count(*) FILTER (WHERE NOT there) AS missing FROM refs GROUP BY link
"""

RESUMED_ORDER_LOAD_SQL = f"""
WITH {_CREATED_SQL}
SELECT entity_id, CASE WHEN customer_id IN (SELECT id FROM cu) THEN 'cus_' || sha256('customer:' || CAST(customer_id AS VARCHAR)) END AS customer_id,
  len(items) AS lines, (SELECT count(*) FROM (SELECT unnest(o.items).product_id AS p) WHERE p IN (SELECT id FROM pr)) AS linked_lines
FROM o
"""
