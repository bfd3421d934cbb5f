"""Order jobs: money checks, delta selection, prerequisites, matching and the
order plan.

All order jobs start from the latest version of each order (by
``extracted_at``).  Money stays decimal; line arrays are reduced with
higher-order functions inside the row, so per-order work needs no shuffle;
joins against the target are many-to-one after reducing the lookup side to
one row per key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.functions import enums, money
from shopshift.functions.text import strip
from shopshift.operators.match import as_text, keyset_by_metadata, unique_lookup
from shopshift.operators.ordering import with_position
from shopshift.sources import tables

# Default lower bound of a delta run.
DEFAULT_SINCE = "2024-07-01 00:00:00"
# Order states a delta run leaves out.
EXCLUDED_STATES = ("canceled", "holded")
# Source statuses the target vocabulary knows.
KNOWN_STATUSES = tuple(enums.ORDER_STATUS)
# Orders with more lines than this are rejected.
MAX_ITEMS_PER_ORDER = 100
# Default batch size of an order run.
DEFAULT_BATCH_SIZE = 50
# Default criteria of the criteria filter: equality and inclusive ranges.
DEFAULT_CRITERIA = {
    "status": "complete",
    "updated_at": {"from": dt.datetime(2024, 1, 1), "to": dt.datetime(2024, 12, 31, 23, 59, 59)},
    "grand_total": {"from": Decimal("50.00")},
}

_WS_SQL = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    """DuckDB expression trimming Unicode white space like the Spark side."""
    return f"regexp_replace({expr}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


LATEST_ORDERS_SQL = """
latest_orders AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY extracted_at DESC) = 1
)"""


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


# ---------------------------------------------------------------- money


def items_total(items: Column) -> Column:
    """Sum of line totals, null lines as 0, 0 for no lines."""
    zero = F.lit(0).cast("decimal(38,2)")
    return F.aggregate(items, zero, lambda acc, x: (acc + F.coalesce(x["row_total"], zero)).cast("decimal(38,2)"))


def checksum_columns(df: DataFrame) -> DataFrame:
    """Add items_total, calculated, declared, discrepancy and passed."""
    it = items_total(F.col("items"))
    calc = (it + money.or_zero(F.col("tax_amount")) + money.or_zero(F.col("shipping_amount"))
            - money.or_zero(F.col("discount_amount")))
    return (df.withColumn("items_total", it)
            .withColumn("calculated", F.round(calc, 2).cast("decimal(38,2)"))
            .withColumn("declared", money.or_zero(F.col("grand_total")))
            .withColumn("discrepancy", F.abs(F.col("calculated") - F.col("declared")).cast("decimal(38,2)"))
            .withColumn("passed", F.col("discrepancy") <= F.lit(Decimal("0.01"))))


def order_checksum(spark: SparkSession, base: str) -> DataFrame:
    """Line totals + tax + shipping - discount against the declared total,
    within one cent, for every order."""
    o = tables.orders(spark, base, ["items", "tax_amount", "shipping_amount", "discount_amount", "grand_total"])
    return checksum_columns(o).select("entity_id", "items_total", "calculated", "declared", "discrepancy", "passed")


ORDER_CHECKSUM_SQL = f"""
WITH {LATEST_ORDERS_SQL},
c AS (
  SELECT entity_id,
    CAST(COALESCE(list_sum(list_transform(items, lambda x: COALESCE(x.row_total, 0))), 0) AS DECIMAL(38,2)) AS items_total,
    tax_amount, shipping_amount, discount_amount, grand_total
  FROM latest_orders
)
SELECT entity_id, items_total,
  CAST(items_total + COALESCE(tax_amount,0) + COALESCE(shipping_amount,0) - COALESCE(discount_amount,0) AS DECIMAL(38,2)) AS calculated,
  CAST(COALESCE(grand_total, 0) AS DECIMAL(18,2)) AS declared,
  CAST(abs(items_total + COALESCE(tax_amount,0) + COALESCE(shipping_amount,0) - COALESCE(discount_amount,0) - COALESCE(grand_total,0)) AS DECIMAL(38,2)) AS discrepancy,
  abs(items_total + COALESCE(tax_amount,0) + COALESCE(shipping_amount,0) - COALESCE(discount_amount,0) - COALESCE(grand_total,0)) <= 0.01 AS passed
FROM c
"""


def order_total_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Total rebuilt from subtotal, tax, shipping and discount; flags orders
    whose declared total disagrees by more than a cent."""
    o = tables.orders(spark, base, ["subtotal", "tax_amount", "shipping_amount", "discount_amount", "grand_total"])
    computed = money.half_up(money.or_zero(F.col("subtotal")) + money.or_zero(F.col("tax_amount"))
                             + money.or_zero(F.col("shipping_amount")) - money.or_zero(F.col("discount_amount")))
    return o.select(
        "entity_id",
        computed.alias("computed_total"),
        F.coalesce(F.col("grand_total"), computed).cast("decimal(18,2)").alias("total"),
        F.coalesce(F.abs(F.col("grand_total") - computed) > F.lit(Decimal("0.01")), F.lit(False)).alias("differs"),
    )


ORDER_TOTAL_REBUILD_SQL = f"""
WITH {LATEST_ORDERS_SQL},
c AS (
  SELECT entity_id, grand_total,
    CAST(round(COALESCE(subtotal,0) + COALESCE(tax_amount,0) + COALESCE(shipping_amount,0) - COALESCE(discount_amount,0), 2) AS DECIMAL(18,2)) AS computed_total
  FROM latest_orders
)
SELECT entity_id, computed_total, CAST(COALESCE(grand_total, computed_total) AS DECIMAL(18,2)) AS total,
  COALESCE(abs(grand_total - computed_total) > 0.01, false) AS differs
FROM c
"""


def amount_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Exact order value and checksum failures per source status."""
    o = checksum_columns(tables.orders(
        spark, base, ["status", "items", "tax_amount", "shipping_amount", "discount_amount", "grand_total"]))
    return o.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~F.col("passed")).alias("bad"),
        F.coalesce(F.sum("grand_total"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )


AMOUNT_BY_STATUS_SQL = f"""
WITH {LATEST_ORDERS_SQL},
c AS (
  SELECT status, grand_total,
    abs(COALESCE(list_sum(list_transform(items, lambda x: COALESCE(x.row_total, 0))), 0) + COALESCE(tax_amount,0)
        + COALESCE(shipping_amount,0) - COALESCE(discount_amount,0) - COALESCE(grand_total,0)) <= 0.01 AS passed
  FROM latest_orders
)
SELECT status, count(*) AS orders, count(*) FILTER (WHERE NOT passed) AS bad,
  CAST(COALESCE(sum(grand_total), 0) AS DECIMAL(38,2)) AS amount
FROM c GROUP BY status
"""


def order_status_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Target status per distinct source status, whether it is known, and how
    many orders carry it."""
    o = tables.orders(spark, base, ["status"])
    return o.groupBy("status").agg(F.count(F.lit(1)).alias("orders")).select(
        "status",
        enums.order_status(F.col("status")).alias("target_status"),
        F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False)).alias("known"),
        "orders",
    )


def _status_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in enums.ORDER_STATUS.items())
    return f"CASE {whens} ELSE '{enums.ORDER_STATUS_DEFAULT}' END"


ORDER_STATUS_MAPPING_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT status, {_status_case_sql('status')} AS target_status,
  COALESCE(status IN ({", ".join(repr(s) for s in KNOWN_STATUSES)}), false) AS known, count(*) AS orders
FROM latest_orders GROUP BY status
"""


# ---------------------------------------------------------------- validation


def prevalidation_findings(df: DataFrame) -> Column:
    """Array of (finding, level) structs of one order row."""
    items = F.col("items")

    def finding(cond: Column, name: str, level: str) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("finding"), F.lit(level).alias("level")))

    email = F.col("customer_email")
    return F.array_compact(F.array(
        finding(F.size(items) == 0, "no_items", "error"),
        finding(F.size(items) > MAX_ITEMS_PER_ORDER, "too_many_items", "error"),
        finding(F.col("status").isNotNull() & ~F.col("status").isin(*KNOWN_STATUSES), "unknown_status", "warning"),
        finding(F.col("customer_id").isNull() & (email.isNull() | (email == "")), "no_customer", "warning"),
        finding(F.exists(items, lambda x: x["product_id"].isNull()), "item_without_product", "warning"),
        finding(F.exists(items, lambda x: x["sku"].isNull() | (x["sku"] == "")), "item_without_sku", "warning"),
    ))


def order_prevalidation(spark: SparkSession, base: str) -> DataFrame:
    """Errors and warnings of each order before mapping; one row per finding."""
    o = tables.orders(spark, base, ["items", "status", "customer_id", "customer_email"])
    return (o.select("entity_id", F.explode(prevalidation_findings(o)).alias("f"))
            .select("entity_id", "f.finding", "f.level"))


ORDER_PREVALIDATION_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT entity_id, 'no_items' AS finding, 'error' AS level FROM latest_orders WHERE len(items) = 0
UNION ALL SELECT entity_id, 'too_many_items', 'error' FROM latest_orders WHERE len(items) > {MAX_ITEMS_PER_ORDER}
UNION ALL SELECT entity_id, 'unknown_status', 'warning' FROM latest_orders
  WHERE status IS NOT NULL AND status NOT IN ({", ".join(repr(s) for s in KNOWN_STATUSES)})
UNION ALL SELECT entity_id, 'no_customer', 'warning' FROM latest_orders
  WHERE customer_id IS NULL AND (customer_email IS NULL OR customer_email = '')
UNION ALL SELECT entity_id, 'item_without_product', 'warning' FROM latest_orders
  WHERE len(list_filter(items, lambda x: x.product_id IS NULL)) > 0
UNION ALL SELECT entity_id, 'item_without_sku', 'warning' FROM latest_orders
  WHERE len(list_filter(items, lambda x: x.sku IS NULL OR x.sku = '')) > 0
"""


def quantity_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Free-text line quantities read as whole numbers, flagging fractional
    and unreadable ones."""
    o = tables.orders(spark, base, ["items"])
    lines = o.select("entity_id", F.explode("items").alias("it"))
    num = money.read_number(F.col("it.qty_ordered"))
    return lines.select(
        "entity_id",
        F.col("it.item_id").alias("item_id"),
        num.try_cast("bigint").alias("quantity"),
        F.coalesce(num != F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num)), F.lit(False)).alias("fractional"),
        (F.col("it.qty_ordered").isNotNull() & num.isNull()).alias("unreadable"),
    )


QUANTITY_PARSING_SQL = f"""
WITH {LATEST_ORDERS_SQL},
l AS (SELECT entity_id, unnest(items) AS it FROM latest_orders),
n AS (SELECT entity_id, it.item_id AS item_id, it.qty_ordered AS q,
        TRY_CAST({strip_sql('it.qty_ordered')} AS DOUBLE) AS d FROM l)
SELECT entity_id, item_id, TRY_CAST(trunc(d) AS BIGINT) AS quantity,
  COALESCE(d <> trunc(d), false) AS fractional, (q IS NOT NULL AND d IS NULL) AS unreadable
FROM n
"""


# ---------------------------------------------------------------- mapping


def migrated_products(spark: SparkSession, base: str) -> DataFrame:
    """Source product id text -> target product id and its first variant id."""
    t = tables.target(spark, base, "dest_products", ["id", "metadata", "variants"])
    picked = (t.select(F.col("metadata").getItem("source_id").alias("source_key"), "id",
                       F.get(F.col("variants"), 0)["id"].alias("variant_id"))
              .filter(F.col("source_key").isNotNull()))
    return picked.groupBy("source_key").agg(
        F.min("id").alias("target_product_id"),
        F.min_by("variant_id", "id").alias("variant_id"))


def order_items_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Order lines mapped to target lines; lines whose product is not on the
    target are dropped."""
    o = tables.orders(spark, base, ["items"])
    lines = o.select("entity_id", F.explode("items").alias("it"))
    mapped = migrated_products(spark, base)
    joined = lines.join(mapped, as_text(F.col("it.product_id")) == mapped.source_key, "inner")
    unit = money.half_up(money.or_zero(F.col("it.price")))
    qty = money.quantity(F.col("it.qty_ordered"))
    return joined.select(
        "entity_id",
        F.col("it.item_id").alias("item_id"),
        "variant_id",
        F.coalesce(F.col("it.name"), F.lit("Product")).alias("title"),
        qty.alias("quantity"),
        unit.alias("unit_price"),
        (unit * qty).cast("decimal(18,2)").alias("total"),
    )


ORDER_ITEMS_MAPPING_SQL = f"""
WITH {LATEST_ORDERS_SQL},
mp AS (
  SELECT metadata['source_id'] AS source_key, arg_min(variants[1].id, id) AS variant_id
  FROM dest_products WHERE metadata['source_id'] IS NOT NULL GROUP BY 1
),
l AS (SELECT entity_id, unnest(items) AS it FROM latest_orders),
q AS (
  SELECT entity_id, it.item_id AS item_id, it.name AS name, it.product_id AS product_id,
    COALESCE(TRY_CAST(trunc(TRY_CAST({strip_sql('it.qty_ordered')} AS DOUBLE)) AS BIGINT), 0) AS quantity,
    CAST(round(COALESCE(it.price, 0), 2) AS DECIMAL(18,2)) AS unit_price
  FROM l
)
SELECT q.entity_id, q.item_id, mp.variant_id, COALESCE(q.name, 'Product') AS title, q.quantity, q.unit_price,
  CAST(q.unit_price * q.quantity AS DECIMAL(18,2)) AS total
FROM q JOIN mp ON CAST(q.product_id AS VARCHAR) = mp.source_key
"""


def invoice_from_order(spark: SparkSession, base: str) -> DataFrame:
    """A posted target invoice derived from each complete, processing or
    closed order."""
    o = tables.orders(spark, base, ["status", "increment_id", "grand_total", "items", "order_currency_code"])
    return o.filter(F.col("status").isin("complete", "processing", "closed")).select(
        "entity_id",
        F.concat(F.lit("INV-"), F.col("increment_id")).alias("invoice_number"),
        F.lit("posted").alias("status"),
        money.or_zero(F.col("grand_total")).alias("amount"),
        F.size("items").alias("line_count"),
        enums.currency_upper(F.col("order_currency_code")).alias("currency"),
    )


INVOICE_FROM_ORDER_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT entity_id, 'INV-' || increment_id AS invoice_number, 'posted' AS status,
  CAST(COALESCE(grand_total, 0) AS DECIMAL(18,2)) AS amount, CAST(len(items) AS INTEGER) AS line_count,
  COALESCE(upper(order_currency_code), 'USD') AS currency
FROM latest_orders WHERE status IN ('complete', 'processing', 'closed')
"""


def payment_status_from_order(status: Column) -> Column:
    return (F.when(status.isin("complete", "closed"), F.lit("captured"))
            .when(status == "canceled", F.lit("canceled")).otherwise(F.lit("pending")))


def payment_from_order(spark: SparkSession, base: str) -> DataFrame:
    """One target payment per order from its embedded payment."""
    o = tables.orders(spark, base, ["payment", "status", "grand_total", "order_currency_code"])
    return o.filter(F.col("payment").isNotNull()).select(
        "entity_id",
        enums.payment_provider(F.col("payment.method")).alias("provider"),
        payment_status_from_order(F.col("status")).alias("status"),
        money.or_zero(F.col("grand_total")).alias("amount"),
        enums.currency_upper(F.col("order_currency_code")).alias("currency"),
        F.col("payment.last_trans_id").alias("transaction_id"),
    )


def _method_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in enums.PAYMENT_METHOD.items())
    return f"CASE {whens} ELSE '{enums.PAYMENT_METHOD_DEFAULT}' END"


PAYMENT_FROM_ORDER_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT entity_id, {_method_case_sql('payment.method')} AS provider,
  CASE WHEN status IN ('complete', 'closed') THEN 'captured' WHEN status = 'canceled' THEN 'canceled' ELSE 'pending' END AS status,
  CAST(COALESCE(grand_total, 0) AS DECIMAL(18,2)) AS amount,
  COALESCE(upper(order_currency_code), 'USD') AS currency, payment.last_trans_id AS transaction_id
FROM latest_orders WHERE payment IS NOT NULL
"""


# ---------------------------------------------------------------- selection


def delta_filter(since) -> Column:
    """``updated_at >= since`` (inclusive) and state not canceled / holded
    (a null state is kept).  ``since=None`` selects every order, as a run
    from the earliest change does."""
    state = F.col("state")
    admitted = state.isNull() | ~state.isin(*EXCLUDED_STATES)
    if since is None:
        return admitted
    return (F.col("updated_at") >= _ts(since)) & admitted


def order_delta_select(spark: SparkSession, base: str, since=DEFAULT_SINCE) -> DataFrame:
    """Orders changed since ``since``, without canceled and held ones."""
    o = tables.orders(spark, base, ["increment_id", "state", "updated_at"])
    return o.filter(delta_filter(since)).select("entity_id", "increment_id", "state", "updated_at")


ORDER_DELTA_SELECT_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT entity_id, increment_id, state, updated_at FROM latest_orders
WHERE updated_at >= TIMESTAMPTZ '{DEFAULT_SINCE}+00' AND (state IS NULL OR state NOT IN ('canceled', 'holded'))
"""


def criteria_predicate(criteria: dict) -> Column:
    """Fold field criteria into one predicate: a plain value means equality,
    a dict with ``from`` / ``to`` an inclusive range; other shapes are
    ignored.  A null column value never matches."""
    pred = F.lit(True)
    for name, cond in criteria.items():
        c = F.col(name)
        if isinstance(cond, dict):
            if not set(cond) <= {"from", "to"} or not cond:
                continue
            if cond.get("from") is not None:
                pred = pred & (c >= F.lit(cond["from"]))
            if cond.get("to") is not None:
                pred = pred & (c <= F.lit(cond["to"]))
            pred = pred & c.isNotNull()
        elif isinstance(cond, (list, tuple, set)):
            continue
        else:
            pred = pred & (c == F.lit(cond))
    return pred


def order_criteria_filter(spark: SparkSession, base: str, criteria: dict | None = None) -> DataFrame:
    """Orders meeting every field criterion."""
    crit = DEFAULT_CRITERIA if criteria is None else criteria
    o = tables.orders(spark, base)
    return o.filter(criteria_predicate(crit)).select("entity_id", "status", "updated_at")


ORDER_CRITERIA_FILTER_SQL = f"""
WITH {LATEST_ORDERS_SQL}
SELECT entity_id, status, updated_at FROM latest_orders
WHERE status = 'complete'
  AND updated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2024-12-31 23:59:59+00'
  AND grand_total >= 50.00
"""


def order_batches(spark: SparkSession, base: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Orders cut into consecutive batches of ``size`` in id order."""
    ids = tables.read_table(spark, base, "shop_orders", ["entity_id"]).distinct()
    positioned = with_position(ids, "entity_id")
    return positioned.select("entity_id", (F.floor((F.col("position") - 1) / size) + 1).cast("bigint").alias("batch"))


ORDER_BATCHES_SQL = f"""
SELECT entity_id, CAST(floor((row_number() OVER (ORDER BY entity_id) - 1) / {DEFAULT_BATCH_SIZE}) + 1 AS BIGINT) AS batch
FROM (SELECT DISTINCT entity_id FROM shop_orders)
"""


# ---------------------------------------------------------------- target lookups


def migrated_customer_keys(spark: SparkSession, base: str) -> DataFrame:
    t = tables.target(spark, base, "dest_customers", ["metadata"])
    return keyset_by_metadata(t, "source_id")


def migrated_product_keys(spark: SparkSession, base: str) -> DataFrame:
    t = tables.target(spark, base, "dest_products", ["metadata"])
    return keyset_by_metadata(t, "source_id")


def order_prerequisites(spark: SparkSession, base: str) -> DataFrame:
    """Each order against what is already migrated: customer, products,
    billing address and a positive total."""
    o = tables.orders(spark, base, ["customer_id", "customer_email", "billing_address", "grand_total", "items"])
    cust = migrated_customer_keys(spark, base).withColumnRenamed("source_key", "cust_key")
    prods = migrated_product_keys(spark, base).withColumn("mapped", F.lit(True))
    pairs = (o.select("entity_id", F.explode("items.product_id").alias("pid"))
             .filter(F.col("pid").isNotNull()).distinct())
    missing = (pairs.join(prods, as_text(F.col("pid")) == prods.source_key, "left")
               .groupBy("entity_id").agg(F.count_if(F.col("mapped").isNull()).alias("missing_products")))
    email = F.col("customer_email")
    joined = (o.join(cust, as_text(F.col("customer_id")) == cust.cust_key, "left")
              .join(missing, "entity_id", "left"))
    return joined.select(
        "entity_id",
        F.col("billing_address").isNull().alias("missing_billing"),
        (F.col("customer_id").isNotNull() & F.col("cust_key").isNull()).alias("customer_missing"),
        (F.col("customer_id").isNull() & (email.isNull() | (email == ""))).alias("guest_without_email"),
        F.coalesce(F.col("missing_products"), F.lit(0)).cast("int").alias("missing_products"),
        (F.col("grand_total").isNull() | (F.col("grand_total") <= 0)).alias("bad_total"),
        F.col("billing_address").isNotNull().alias("ok"),
    )


ORDER_PREREQUISITES_SQL = f"""
WITH {LATEST_ORDERS_SQL},
cust AS (SELECT DISTINCT metadata['source_id'] AS k FROM dest_customers WHERE metadata['source_id'] IS NOT NULL),
prod AS (SELECT DISTINCT metadata['source_id'] AS k FROM dest_products WHERE metadata['source_id'] IS NOT NULL),
pairs AS (SELECT DISTINCT entity_id, unnest(list_transform(items, lambda x: x.product_id)) AS pid FROM latest_orders),
miss AS (
  SELECT entity_id, count(*) FILTER (WHERE prod.k IS NULL) AS n
  FROM pairs LEFT JOIN prod ON CAST(pairs.pid AS VARCHAR) = prod.k WHERE pid IS NOT NULL GROUP BY entity_id
)
SELECT o.entity_id, o.billing_address IS NULL AS missing_billing,
  (o.customer_id IS NOT NULL AND cust.k IS NULL) AS customer_missing,
  (o.customer_id IS NULL AND (o.customer_email IS NULL OR o.customer_email = '')) AS guest_without_email,
  CAST(COALESCE(miss.n, 0) AS INTEGER) AS missing_products,
  (o.grand_total IS NULL OR o.grand_total <= 0) AS bad_total,
  o.billing_address IS NOT NULL AS ok
FROM latest_orders o LEFT JOIN cust ON CAST(o.customer_id AS VARCHAR) = cust.k LEFT JOIN miss ON o.entity_id = miss.entity_id
"""


def unmapped_order_products(spark: SparkSession, base: str) -> DataFrame:
    """Per order, the ordered products not yet on the target, with the
    number of lines of each."""
    o = tables.orders(spark, base, ["items"])
    lines = (o.select("entity_id", F.explode("items.product_id").alias("product_id"))
             .filter(F.col("product_id").isNotNull())
             .groupBy("entity_id", "product_id").agg(F.count(F.lit(1)).alias("lines")))
    prods = migrated_product_keys(spark, base)
    return lines.join(prods, as_text(F.col("product_id")) == prods.source_key, "left_anti")


UNMAPPED_ORDER_PRODUCTS_SQL = f"""
WITH {LATEST_ORDERS_SQL},
prod AS (SELECT DISTINCT metadata['source_id'] AS k FROM dest_products WHERE metadata['source_id'] IS NOT NULL),
l AS (SELECT entity_id, unnest(list_transform(items, lambda x: x.product_id)) AS product_id FROM latest_orders)
SELECT entity_id, product_id, count(*) AS lines FROM l
WHERE product_id IS NOT NULL AND CAST(product_id AS VARCHAR) NOT IN (SELECT k FROM prod)
GROUP BY entity_id, product_id
"""


def unmapped_order_customers(spark: SparkSession, base: str) -> DataFrame:
    """Registered customers with orders who are not yet on the target."""
    o = tables.orders(spark, base, ["customer_id"])
    per = (o.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")))
    cust = migrated_customer_keys(spark, base)
    return per.join(cust, as_text(F.col("customer_id")) == cust.source_key, "left_anti")


UNMAPPED_ORDER_CUSTOMERS_SQL = f"""
WITH {LATEST_ORDERS_SQL},
cust AS (SELECT DISTINCT metadata['source_id'] AS k FROM dest_customers WHERE metadata['source_id'] IS NOT NULL)
SELECT customer_id, count(*) AS orders FROM latest_orders
WHERE customer_id IS NOT NULL AND CAST(customer_id AS VARCHAR) NOT IN (SELECT k FROM cust)
GROUP BY customer_id
"""


def order_unknown_skus(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose trimmed SKU matches no trimmed catalog SKU; null and
    empty line SKUs are listed too."""
    o = tables.orders(spark, base, ["items"])
    lines = o.select("entity_id", F.explode("items").alias("it")).select(
        "entity_id", F.col("it.item_id").alias("item_id"), F.col("it.sku").alias("sku"))
    catalog = (tables.products(spark, base, ["sku"]).select(strip(F.col("sku")).alias("catalog_sku"))
               .filter(F.col("catalog_sku").isNotNull() & (F.col("catalog_sku") != "")).distinct())
    keyed = lines.withColumn("_k", strip(F.col("sku")))
    blank = keyed.filter(F.col("_k").isNull() | (F.col("_k") == ""))
    unknown = keyed.filter(F.col("_k").isNotNull() & (F.col("_k") != "")).join(
        catalog, F.col("_k") == F.col("catalog_sku"), "left_anti")
    return blank.unionByName(unknown).drop("_k")


ORDER_UNKNOWN_SKUS_SQL = f"""
WITH {LATEST_ORDERS_SQL},
lp AS (SELECT * FROM catalog_products QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
cat AS (SELECT DISTINCT {strip_sql('sku')} AS k FROM lp WHERE sku IS NOT NULL),
l AS (SELECT entity_id, unnest(items) AS it FROM latest_orders)
SELECT entity_id, it.item_id AS item_id, it.sku AS sku FROM l
WHERE it.sku IS NULL OR {strip_sql('it.sku')} = '' OR {strip_sql('it.sku')} NOT IN (SELECT k FROM cat WHERE k <> '')
"""


def invoices_payments_of_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its invoice and payment counts and invoice total, in
    one pass over each table instead of per-order lookups."""
    ids = tables.read_table(spark, base, "shop_orders", ["entity_id"]).distinct()
    inv = tables.invoices(spark, base, ["order_id", "state", "grand_total"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("state") == "paid").alias("paid_invoices"),
        F.sum("grand_total").alias("invoice_total"))
    pay = tables.payments(spark, base, ["order_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    j = (ids.join(inv, ids.entity_id == inv.order_id, "left").drop("order_id")
         .join(pay, ids.entity_id == pay.order_id, "left").drop("order_id"))
    return j.select(
        "entity_id",
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid_invoices", F.lit(0)).cast("bigint").alias("paid_invoices"),
        F.coalesce("invoice_total", F.lit(0)).cast("decimal(38,2)").alias("invoice_total"),
    )


INVOICES_PAYMENTS_OF_ORDERS_SQL = """
WITH ids AS (SELECT DISTINCT entity_id FROM shop_orders),
inv AS (SELECT DISTINCT entity_id, order_id, state, grand_total FROM shop_invoices),
ia AS (SELECT order_id, count(*) AS invoices, count(*) FILTER (WHERE state = 'paid') AS paid_invoices,
         sum(grand_total) AS invoice_total FROM inv GROUP BY order_id),
pa AS (SELECT order_id, count(*) AS payments FROM shop_payments GROUP BY order_id)
SELECT ids.entity_id, CAST(COALESCE(ia.invoices, 0) AS BIGINT) AS invoices, CAST(COALESCE(pa.payments, 0) AS BIGINT) AS payments,
  CAST(COALESCE(ia.paid_invoices, 0) AS BIGINT) AS paid_invoices, CAST(COALESCE(ia.invoice_total, 0) AS DECIMAL(38,2)) AS invoice_total
FROM ids LEFT JOIN ia ON ids.entity_id = ia.order_id LEFT JOIN pa ON ids.entity_id = pa.order_id
"""


# ---------------------------------------------------------------- matching


def utc_day(at):
    """Calendar day in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def match_orders(src: DataFrame, target: DataFrame) -> DataFrame:
    """``entity_id, target_id, rule`` for source orders already on the
    target.

    Rule 'increment_id': target metadata source_increment_id equals the
    increment id.  Only for orders without such a match, rule 'fallback':
    same lower-cased trimmed e-mail, same UTC day of creation and totals
    within a cent.  The fallback is an equi-join on (e-mail, day, amount):
    each target order is listed under the three amounts within a cent, so no
    pair of orders that merely share an e-mail and a day is ever formed, and
    the source orders are read once.
    """
    by_inc = unique_lookup(target, F.col("metadata").getItem("source_increment_id"), "id", "inc_key", "inc_target")
    amount = lambda c: c.try_cast("decimal(18,2)")
    total, cent = F.col("total"), F.lit(Decimal("0.01"))
    alike = (target.select(F.lower(strip(F.col("email"))).alias("m_email"), utc_day(F.col("created_at")).alias("m_day"),
                           F.explode(F.array(amount(total - cent), amount(total), amount(total + cent))).alias("m_total"), "id")
             .filter(F.col("m_email").isNotNull() & F.col("m_day").isNotNull() & F.col("m_total").isNotNull())
             .groupBy("m_email", "m_day", "m_total").agg(F.min("id").alias("fb_target")))
    keyed = src.select("entity_id", "increment_id", F.lower(strip(F.col("customer_email"))).alias("m_email"),
                       utc_day(F.col("created_at")).alias("m_day"), amount(F.col("grand_total")).alias("m_total"))
    found = (keyed.join(by_inc, keyed.increment_id == by_inc.inc_key, "left")
             .join(alike, ["m_email", "m_day", "m_total"], "left"))
    return found.select(
        "entity_id", F.coalesce("inc_target", "fb_target").alias("target_id"),
        F.when(F.col("inc_target").isNotNull(), F.lit("increment_id")).otherwise(F.lit("fallback")).alias("rule"),
    ).filter(F.col("target_id").isNotNull())


def order_matching(spark: SparkSession, base: str) -> DataFrame:
    """For each source order, the target order that already represents it."""
    src = tables.orders(spark, base, ["increment_id", "customer_email", "created_at", "grand_total"])
    target = tables.target(spark, base, "dest_orders", ["id", "metadata", "email", "created_at", "total"])
    return match_orders(src, target)


ORDER_MATCHING_SQL = f"""
WITH {LATEST_ORDERS_SQL},
inc AS (SELECT metadata['source_increment_id'] AS k, min(id) AS tid FROM dest_orders
        WHERE metadata['source_increment_id'] IS NOT NULL GROUP BY 1),
m1 AS (SELECT o.entity_id, inc.tid FROM latest_orders o JOIN inc ON o.increment_id = inc.k),
fb AS (
  SELECT o.entity_id, min(d.id) AS tid
  FROM latest_orders o JOIN dest_orders d
    ON lower({strip_sql('o.customer_email')}) = lower({strip_sql('d.email')})
   AND CAST(timezone('UTC', o.created_at) AS DATE) = CAST(timezone('UTC', d.created_at) AS DATE)
   AND abs(d.total - o.grand_total) <= 0.01
  WHERE o.entity_id NOT IN (SELECT entity_id FROM m1)
  GROUP BY o.entity_id
)
SELECT entity_id, tid AS target_id, 'increment_id' AS rule FROM m1
UNION ALL SELECT entity_id, tid, 'fallback' FROM fb
"""


def plan_orders(orders_df: DataFrame, target: DataFrame, since) -> DataFrame:
    """Order plan over latest order versions: delta selection, failure
    rules, skip of orders already on the target, target status."""
    sel = checksum_columns(orders_df.filter(delta_filter(since)))
    matches = match_orders(sel.select("entity_id", "increment_id", "customer_email", "created_at", "grand_total"),
                           target)
    j = sel.join(matches.select("entity_id", F.col("target_id").alias("match_id")), "entity_id", "left")
    failed = F.col("billing_address").isNull() | (F.size("items") == 0) | ~F.col("passed")
    action = (F.when(failed, F.lit("failed")).when(F.col("match_id").isNotNull(), F.lit("skip"))
              .otherwise(F.lit("create")))
    return j.select(
        "entity_id", "increment_id",
        enums.order_status(F.col("status")).alias("target_status"),
        action.alias("action"),
        F.col("match_id").alias("target_id"),
        "grand_total", "customer_id", "customer_email", "created_at", "updated_at", "items", "payment",
        "status", "order_currency_code", "billing_address", "shipping_address", "tax_amount", "shipping_amount",
        "discount_amount", "subtotal", "discrepancy",
    )


ORDER_PLAN_COLUMNS = ["increment_id", "status", "state", "customer_id", "customer_email", "order_currency_code",
                      "grand_total", "subtotal", "tax_amount", "shipping_amount", "discount_amount", "created_at",
                      "updated_at", "billing_address", "shipping_address", "payment", "items"]


def order_plan(spark: SparkSession, base: str, since=DEFAULT_SINCE) -> DataFrame:
    """Full order plan rows (with the columns later steps need)."""
    o = tables.orders(spark, base, ORDER_PLAN_COLUMNS)
    target = tables.target(spark, base, "dest_orders", ["id", "metadata", "email", "created_at", "total"])
    return plan_orders(o, target, since)


def order_sync_sql(since: str | None = DEFAULT_SINCE) -> str:
    """Reference SQL of the order plan from ``since`` on (``None``: all orders)."""
    bound = "" if since is None else f"updated_at >= TIMESTAMPTZ '{since}+00' AND "
    return f"""
WITH {LATEST_ORDERS_SQL},
sel AS (
  SELECT * FROM latest_orders
  WHERE {bound}(state IS NULL OR state NOT IN ('canceled', 'holded'))
),
inc AS (SELECT DISTINCT metadata['source_increment_id'] AS k FROM dest_orders WHERE metadata['source_increment_id'] IS NOT NULL),
fb AS (
  SELECT DISTINCT o.entity_id FROM sel o JOIN dest_orders d
    ON lower({strip_sql('o.customer_email')}) = lower({strip_sql('d.email')})
   AND CAST(timezone('UTC', o.created_at) AS DATE) = CAST(timezone('UTC', d.created_at) AS DATE)
   AND abs(d.total - o.grand_total) <= 0.01
)
SELECT entity_id, increment_id, {_status_case_sql('status')} AS target_status,
  CASE
    WHEN billing_address IS NULL OR len(items) = 0
      OR abs(COALESCE(list_sum(list_transform(items, lambda x: COALESCE(x.row_total, 0))), 0) + COALESCE(tax_amount,0)
             + COALESCE(shipping_amount,0) - COALESCE(discount_amount,0) - COALESCE(grand_total,0)) > 0.01 THEN 'failed'
    WHEN increment_id IN (SELECT k FROM inc) OR entity_id IN (SELECT entity_id FROM fb) THEN 'skip'
    ELSE 'create'
  END AS action
FROM sel
"""


ORDER_SYNC_SQL = order_sync_sql(DEFAULT_SINCE)


def order_value_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Order value of both shops per month and currency: what is not migrated yet, and what arrived with another total.

    Target totals are summed per source order before they meet the orders, so an order that was migrated twice counts
    once among the orders and twice in the target amount.
    """
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    source = tables.orders(spark, base, ["entity_id", "created_at", "order_currency_code", "grand_total"])
    target = (tables.target(spark, base, "dest_orders", ["metadata", "total"])
              .groupBy(F.col("metadata").getItem("source_order_id").alias("source_order_id")).agg(amount("total").alias("arrived")))
    month = F.trunc(F.to_date(F.date_format("created_at", "yyyy-MM-dd")), "month")
    joined = source.join(target, F.col("entity_id").cast("string") == F.col("source_order_id"), "left")
    return (joined.groupBy(month.alias("month"), F.upper(F.coalesce("order_currency_code", F.lit("USD"))).alias("currency"))
            .agg(F.count("*").alias("orders"), amount("grand_total").alias("source_amount"),
                 F.count("source_order_id").alias("migrated"),
                 amount(F.when(F.col("source_order_id").isNull(), F.col("grand_total"))).alias("open_amount"),
                 amount("arrived").alias("target_amount"))
            .withColumn("difference", (F.col("target_amount") + F.col("open_amount") - F.col("source_amount")).cast("decimal(38,2)")))


ORDER_VALUE_BY_MONTH_SQL = """
WITH o AS (SELECT entity_id::VARCHAR AS id, created_at, coalesce(upper(order_currency_code), 'USD') AS currency, coalesce(grand_total, 0) AS amount
           FROM shop_orders QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY extracted_at DESC) = 1),
t AS (SELECT o.*, (SELECT count(*) FROM dest_orders d WHERE d.metadata['source_order_id'] = o.id) AS copies,
             (SELECT coalesce(sum(total), 0) FROM dest_orders d WHERE d.metadata['source_order_id'] = o.id) AS arrived FROM o)
SELECT date_trunc('month', created_at)::DATE AS month, currency, count(*) AS orders, sum(amount) AS source_amount,
       count(*) FILTER (copies > 0) AS migrated, coalesce(sum(amount) FILTER (copies = 0), 0) AS open_amount, sum(arrived) AS target_amount,
       sum(arrived) + coalesce(sum(amount) FILTER (copies = 0), 0) - sum(amount) AS difference
FROM t GROUP BY ALL
"""
