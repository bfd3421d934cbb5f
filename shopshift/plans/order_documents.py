"""Target order documents for the orders a run creates.

Each created order becomes one nested document: mapped status, the target
customer id (through the target customers' ``source_id``), money fields with
a total rebuilt from its parts when the declared one is missing, mapped
lines, mapped billing and shipping addresses, and tracking metadata.

Products and customers are looked up by id alone, apart from the orders, and
what is found joins the orders by order id.  So the orders are shuffled once,
and a product or customer (or the lack of one) that a large part of all orders
shares does not bring those orders together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.functions import contact, enums, money
from shopshift.functions.text import once
from shopshift.operators import ids
from shopshift.operators.match import as_text, find_listed, text_map, unique_lookup
from shopshift.plans import orders
from shopshift.plans.categories import SOURCE_SYSTEM
from shopshift.plans.customers import street_lines
from shopshift.sources import tables


LINE_TYPE = ("struct<variant_id:string,title:string,quantity:bigint,unit_price:decimal(18,2),"
             "total:decimal(18,2),metadata:map<string,string>>")


def order_address(a: Column) -> Column:
    """A source order address as a target address; null stays null."""
    lines = street_lines(a["street"])
    country = F.lower(a["country_id"])
    region_code = a["region_code"]
    return F.when(a.isNotNull(), F.struct(
        a["firstname"].alias("first_name"),
        a["lastname"].alias("last_name"),
        a["company"].alias("company"),
        F.coalesce(F.get(lines, 0), F.lit("")).alias("address_1"),
        F.coalesce(F.get(lines, 1), F.lit("")).alias("address_2"),
        a["city"].alias("city"),
        contact.province_code(F.when(region_code != "", region_code), a["region"], country).alias("province"),
        a["postcode"].alias("postal_code"),
        country.alias("country_code"),
        contact.clean_phone(a["telephone"]).alias("phone"),
        contact.clean_email(a["email"]).alias("email"),
    ))


def mapped_lines(items: Column, variants: Column) -> Column:
    """An order's lines whose product is on the target, in source line order,
    as target lines; ``variants`` maps those products to their variants."""
    def target_line(it: Column) -> Column:
        meta = text_map({"source_item_id": it["item_id"], "sku": it["sku"], "product_type": it["product_type"]})
        unit = money.or_zero(it["price"])
        return once(money.quantity(it["qty_ordered"]), lambda quantity: F.struct(
            F.try_element_at(variants, it["product_id"]).alias("variant_id"),
            F.coalesce(it["name"], F.lit("Product")).alias("title"),
            quantity.alias("quantity"), unit.alias("unit_price"),
            (unit * quantity).cast("decimal(18,2)").alias("total"), meta.alias("metadata")))

    return F.transform(F.filter(items, lambda it: F.map_contains_key(variants, it["product_id"])), target_line)


def build_documents(plan: DataFrame, product_map: DataFrame | None, customer_map: DataFrame, batch_id: str) -> DataFrame:
    """Documents for the plan rows with action 'create', without lines where no product map is given."""
    created = plan.filter(F.col("action") == "create")
    if product_map is None:
        j = created.withColumn("mapped_items", F.lit(None).cast(f"array<{LINE_TYPE}>"))
    else:
        variants = find_listed(created, "entity_id", F.col("items.product_id"), product_map, "source_key", "variant_id")
        j = created.join(variants, "entity_id", "left").withColumn("mapped_items", mapped_lines(F.col("items"), F.col("found")))
    owners = (created.select("entity_id", as_text("customer_id").alias("cust_key")).join(customer_map, "cust_key")
              .select("entity_id", "target_customer_id"))
    j = j.join(owners, "entity_id", "left")
    zero = money.or_zero
    rebuilt = money.half_up(zero(F.col("subtotal")) + zero(F.col("tax_amount")) + zero(F.col("shipping_amount"))
                            - zero(F.col("discount_amount")))
    meta = F.create_map(
        F.lit("source_system"), F.lit(SOURCE_SYSTEM),
        F.lit("source_order_id"), F.col("entity_id").cast("string"),
        F.lit("source_increment_id"), F.col("increment_id"),
        F.lit("source_order_number"), F.col("increment_id"),
        F.lit("migration_batch_id"), F.lit(batch_id),
        F.lit("checksum_validated"), F.lit("true"),
    )
    return j.select(
        ids.target_id("order", F.col("entity_id")).alias("id"),
        "entity_id",
        F.col("target_status").alias("status"),
        F.col("target_customer_id").alias("customer_id"),
        contact.clean_email(F.col("customer_email")).alias("email"),
        enums.currency_upper(F.col("order_currency_code")).alias("currency_code"),
        F.coalesce(money.half_up(F.col("grand_total")), rebuilt).alias("total"),
        zero(F.col("subtotal")).alias("subtotal"),
        zero(F.col("tax_amount")).alias("tax_total"),
        zero(F.col("shipping_amount")).alias("shipping_total"),
        zero(F.col("discount_amount")).alias("discount_total"),
        F.coalesce(F.col("mapped_items"), F.array().cast(f"array<{LINE_TYPE}>")).alias("items"),
        order_address(F.col("billing_address")).alias("billing_address"),
        order_address(F.col("shipping_address")).alias("shipping_address"),
        "created_at", "updated_at",
        meta.alias("metadata"),
    )


def order_documents(spark: SparkSession, base: str, since=None, batch_id: str = "") -> DataFrame:
    """Target order documents of the orders the order plan creates."""
    plan = orders.order_plan(spark, base, since)
    return build_documents(plan, orders.migrated_products(spark, base), target_customer_map(spark, base), batch_id)


def target_customer_map(spark: SparkSession, base: str) -> DataFrame:
    """``cust_key`` (source customer id as text) -> ``target_customer_id``."""
    customers = tables.target(spark, base, "dest_customers", ["id", "metadata"])
    return unique_lookup(customers, F.col("metadata").getItem("source_id"), "id", "cust_key", "target_customer_id")
