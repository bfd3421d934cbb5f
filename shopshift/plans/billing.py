"""Invoice and payment jobs, and money reconciliation of migrated orders.

An order counts as migrated when a target order carries its id in metadata
``source_order_id``.  Invoices and payments of migrated orders are matched to
the rows already on that target order inside the order's row: one equi-join
brings each to its order, whose own few invoices or payments are searched.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.functions import enums, money
from shopshift.operators.match import as_text, text_map, unique_lookup
from shopshift.plans.orders import LATEST_ORDERS_SQL, _method_case_sql
from shopshift.sources import tables

# Largest drift of an invoice total from its order total that is corrected.
AUTO_CORRECT_LIMIT = Decimal("1.00")
# A migration is accepted from this pass rate on.
CHECKSUM_PASS_THRESHOLD = 95.0

CENT = Decimal("0.01")


# Source columns that only the written documents need.
INVOICE_DETAILS = ("tax_amount", "shipping_amount", "subtotal", "transaction_id")
PAYMENT_DETAILS = ("cc_last4", "cc_type", "parent_id")
LINE_TYPE = "struct<product_id:string,title:string,quantity:bigint,unit_price:decimal(18,2),total:decimal(18,2)>"


# ---------------------------------------------------------------- lookups


def migrated_orders(target_orders: DataFrame) -> DataFrame:
    """``order_key`` (source order id as text) -> ``target_order_id``."""
    return unique_lookup(target_orders, F.col("metadata").getItem("source_order_id"), "id",
                         "order_key", "target_order_id")


def of_invoice(increment_id: Column, ti: Column) -> Column:
    """Whether the target invoice ``ti`` is the source invoice with this increment id."""
    return F.coalesce((ti["metadata"].getItem("source_increment_id") == increment_id)
                      | ti["invoice_number"].endswith(increment_id), F.lit(False))


def of_payment(transaction_id: Column, tp: Column) -> Column:
    """Whether the target payment ``tp`` has this transaction."""
    return F.coalesce(tp["transaction_id"] == transaction_id, F.lit(False))


def _dest_orders(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return tables.target(spark, base, "dest_orders", cols)


# ---------------------------------------------------------------- invoices


def matched(rows: DataFrame, order_map: DataFrame, target_orders: DataFrame, name: str, same, name_id: str) -> DataFrame:
    """The ``rows`` of migrated orders (``order_map``, whose other columns they get),
    with ``name_id``, the smallest id in the list ``name`` of each row's target
    order for which ``same`` holds, and ``matches``, the places of all of them.
    All that is known of an order is brought together by its key first, so the
    rows are joined once; the list is searched inside the row."""
    lists = (target_orders.select(F.col("metadata").getItem("source_order_id").alias("order_key"), "id", name)
             .filter(F.col("order_key").isNotNull()).groupBy("order_key").agg(F.min_by(name, "id").alias("_list")))
    known = order_map.join(lists, "order_key", "left")
    j = rows.join(known, as_text(rows.order_id) == known.order_key).drop("order_key")
    places = F.filter(F.transform("_list", lambda x, k: F.when(same(x), F.struct(x["id"].alias("id"), k.alias("place")))), lambda x: x.isNotNull())
    return j.withColumn("matches", places).withColumn(name_id, F.array_min("matches")["id"]).drop("_list")


def match_invoices(inv: DataFrame, order_map: DataFrame, target_orders: DataFrame) -> DataFrame:
    """The invoices (``order_id``, ``increment_id``) of migrated orders with
    ``target_order_id`` and ``target_invoice_id`` (null when no match)."""
    return matched(inv, order_map, target_orders, "invoices", lambda x: of_invoice(F.col("increment_id"), x), "target_invoice_id")


def match_payments(pay: DataFrame, order_map: DataFrame, target_orders: DataFrame) -> DataFrame:
    """The payments (``order_id``, ``last_trans_id``) of migrated orders with
    ``target_order_id`` and ``target_payment_id`` (null when no match)."""
    return matched(pay, order_map, target_orders, "payments", lambda x: of_payment(F.col("last_trans_id"), x), "target_payment_id")


def invoice_plan(spark: SparkSession, base: str, order_map: DataFrame | None = None) -> DataFrame:
    """Invoice plan rows: status, amount with small drifts corrected, action."""
    t = _dest_orders(spark, base, ["id", "metadata", "invoices"])
    omap = migrated_orders(t) if order_map is None else order_map
    inv = tables.invoices(spark, base, ["increment_id", "order_id", "state", "grand_total", "items", *INVOICE_DETAILS])
    totals = tables.orders(spark, base, ["grand_total"]).select(
        as_text("entity_id").alias("order_key"), F.col("grand_total").alias("order_total"))
    j = match_invoices(inv, omap.join(totals, "order_key", "left"), t)
    drift = F.abs(F.col("grand_total") - F.col("order_total"))
    corrected = F.coalesce((drift > F.lit(CENT)) & (drift <= F.lit(AUTO_CORRECT_LIMIT)), F.lit(False))
    action = (F.when(F.col("grand_total").isNull(), F.lit("failed"))
              .when(F.col("target_invoice_id").isNotNull(), F.lit("skip")).otherwise(F.lit("create")))
    return j.select(
        "entity_id", "target_order_id",
        enums.invoice_status(F.col("state")).alias("status"),
        F.when(corrected, F.col("order_total")).otherwise(F.col("grand_total")).cast("decimal(18,2)").alias("amount"),
        corrected.alias("corrected"),
        action.alias("action"),
        F.col("grand_total").alias("original_amount"),
        "increment_id", "order_id", "target_invoice_id", "items", *INVOICE_DETAILS,
    )


def _invoice_state_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in enums.INVOICE_STATE.items())
    return f"CASE {whens} ELSE '{enums.INVOICE_STATE_DEFAULT}' END"


_TARGET_INVOICES_SQL = """
tmap AS (SELECT metadata['source_order_id'] AS k, min(id) AS tid FROM dest_orders
         WHERE metadata['source_order_id'] IS NOT NULL GROUP BY 1),
tinv AS (SELECT id AS tid, unnest(invoices) AS ti FROM dest_orders),
inv AS (SELECT DISTINCT ON (entity_id) * FROM shop_invoices),
minv AS (
  SELECT i.entity_id, min(t.ti.id) AS tiid FROM inv i JOIN tmap ON CAST(i.order_id AS VARCHAR) = tmap.k
  JOIN tinv t ON t.tid = tmap.tid
  WHERE i.increment_id IS NOT NULL AND (t.ti.metadata['source_increment_id'] = i.increment_id
        OR ends_with(t.ti.invoice_number, i.increment_id))
  GROUP BY i.entity_id
)"""

INVOICE_SYNC_SQL = f"""
WITH {LATEST_ORDERS_SQL}, {_TARGET_INVOICES_SQL}
SELECT i.entity_id, tmap.tid AS target_order_id, {_invoice_state_case_sql('i.state')} AS status,
  CAST(CASE WHEN abs(i.grand_total - o.grand_total) > 0.01 AND abs(i.grand_total - o.grand_total) <= 1.00
       THEN o.grand_total ELSE i.grand_total END AS DECIMAL(18,2)) AS amount,
  COALESCE(abs(i.grand_total - o.grand_total) > 0.01 AND abs(i.grand_total - o.grand_total) <= 1.00, false) AS corrected,
  CASE WHEN i.grand_total IS NULL THEN 'failed' WHEN minv.tiid IS NOT NULL THEN 'skip' ELSE 'create' END AS action
FROM inv i JOIN tmap ON CAST(i.order_id AS VARCHAR) = tmap.k
LEFT JOIN latest_orders o ON o.entity_id = i.order_id
LEFT JOIN minv ON minv.entity_id = i.entity_id
"""


def invoice_matching(spark: SparkSession, base: str) -> DataFrame:
    """Source invoices of migrated orders already present on that order."""
    t = _dest_orders(spark, base, ["id", "metadata", "invoices"])
    inv = tables.invoices(spark, base, ["increment_id", "order_id"])
    m = match_invoices(inv, migrated_orders(t), t)
    return m.filter(F.col("target_invoice_id").isNotNull()).select("entity_id", "target_order_id", "target_invoice_id")


INVOICE_MATCHING_SQL = f"""
WITH {_TARGET_INVOICES_SQL}
SELECT minv.entity_id, tmap.tid AS target_order_id, minv.tiid AS target_invoice_id
FROM minv JOIN inv i ON i.entity_id = minv.entity_id JOIN tmap ON CAST(i.order_id AS VARCHAR) = tmap.k
"""


def target_product_ids(spark: SparkSession, base: str) -> DataFrame:
    """``source_key`` (source product id as text) -> ``product_id`` on the target."""
    return unique_lookup(tables.target(spark, base, "dest_products", ["id", "metadata"]),
                         F.col("metadata").getItem("source_id"), "id", "source_key", "product_id")


def map_invoice_lines(inv: DataFrame, product_ids: DataFrame) -> DataFrame:
    """The lines of invoices as target lines, with their place (``pos``)."""
    lines = inv.select(F.col("entity_id").alias("invoice_id"), F.posexplode("items").alias("pos", "it"))
    j = lines.join(product_ids, as_text(F.col("it.product_id")) == product_ids.source_key, "left")
    return j.select(
        "invoice_id", "pos",
        F.col("it.entity_id").alias("line_id"),
        "product_id",
        F.coalesce(F.col("it.name"), F.lit("Product")).alias("title"),
        money.quantity(F.col("it.qty")).alias("quantity"),
        money.half_even(money.or_zero(F.col("it.price"))).alias("unit_price"),
        money.half_even(money.or_zero(F.col("it.row_total"))).alias("total"),
    )


def invoice_items_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Invoice lines mapped to target lines; lines whose product is not on the
    target keep a null product."""
    return map_invoice_lines(tables.invoices(spark, base, ["items"]), target_product_ids(spark, base)).drop("pos")


def build_invoice_documents(plan: DataFrame, product_ids: DataFrame | None) -> DataFrame:
    """Target invoices for the rows of an invoice plan that it creates: number,
    amounts, all lines in source order, and where they come from.  Corrected
    invoices keep their original amount in the metadata.  Without
    ``product_ids`` the lines are left out."""
    created = plan.filter(F.col("action") == "create")
    line = ("product_id", "title", "quantity", "unit_price", "total")
    none = F.array().cast(f"array<{LINE_TYPE}>")
    if product_ids is None:
        j = created.withColumn("lines", none)
    else:
        lines = (map_invoice_lines(created, product_ids).groupBy("invoice_id")
                 .agg(F.array_sort(F.collect_list(F.struct("pos", F.struct(*line).alias("line")))).alias("lines"))
                 .select("invoice_id", F.transform("lines", lambda x: x["line"]).alias("lines")))
        j = created.join(lines, created.entity_id == lines.invoice_id, "left")
    meta = text_map({
        "source_invoice_id": F.col("entity_id"), "source_increment_id": F.col("increment_id"), "source_order_id": F.col("order_id"),
        "amount_corrected": F.when(F.col("corrected"), F.lit("true")), "original_amount": F.when(F.col("corrected"), F.col("original_amount"))})
    return j.select(
        "entity_id", "target_order_id",
        F.concat(F.lit("INV-"), F.coalesce("increment_id", as_text("entity_id"))).alias("invoice_number"),
        "status", "amount", *[F.col(c).cast("decimal(18,2)").alias(c) for c in INVOICE_DETAILS[:3]], "transaction_id",
        F.coalesce("lines", none).alias("items"), meta.alias("metadata"))


def invoice_documents(spark: SparkSession, base: str) -> DataFrame:
    """The complete target invoice for each invoice that the plan creates."""
    return build_invoice_documents(invoice_plan(spark, base), target_product_ids(spark, base))


def _strip_sql(e: str) -> str:
    from shopshift.plans.orders import strip_sql
    return strip_sql(e)


INVOICE_ITEMS_MAPPING_SQL = f"""
WITH inv AS (SELECT DISTINCT ON (entity_id) * FROM shop_invoices),
mp AS (SELECT metadata['source_id'] AS k, min(id) AS pid FROM dest_products WHERE metadata['source_id'] IS NOT NULL GROUP BY 1),
l AS (SELECT entity_id AS invoice_id, unnest(items) AS it FROM inv)
SELECT l.invoice_id, it.entity_id AS line_id, mp.pid AS product_id, COALESCE(it.name, 'Product') AS title,
  COALESCE(TRY_CAST(trunc(TRY_CAST({_strip_sql('it.qty')} AS DOUBLE)) AS BIGINT), 0) AS quantity,
  CAST(round_even(COALESCE(it.price, 0), 2) AS DECIMAL(18,2)) AS unit_price,
  CAST(round_even(COALESCE(it.row_total, 0), 2) AS DECIMAL(18,2)) AS total
FROM l LEFT JOIN mp ON CAST(it.product_id AS VARCHAR) = mp.k
"""


KNOWN_INVOICE_STATES = tuple(enums.INVOICE_STATE)


def invoice_prevalidation(spark: SparkSession, base: str) -> DataFrame:
    """Errors and warnings of each invoice before mapping."""
    inv = tables.invoices(spark, base, ["order_id", "state", "grand_total", "transaction_id"])

    def finding(cond: Column, name: str, level: str) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("finding"), F.lit(level).alias("level")))

    tx = F.col("transaction_id")
    findings = F.array_compact(F.array(
        finding(F.col("state").isNotNull() & ~F.col("state").isin(*KNOWN_INVOICE_STATES), "unknown_state", "warning"),
        finding(F.col("grand_total").isNotNull() & (F.col("grand_total") <= 0), "non_positive_total", "warning"),
        finding((F.col("state") == "paid") & (tx.isNull() | (tx == "")), "paid_without_transaction", "warning"),
        finding(F.col("order_id").isNull(), "no_order", "error"),
    ))
    return inv.select("entity_id", F.explode(findings).alias("f")).select("entity_id", "f.finding", "f.level")


INVOICE_PREVALIDATION_SQL = f"""
WITH inv AS (SELECT DISTINCT ON (entity_id) * FROM shop_invoices)
SELECT entity_id, 'unknown_state' AS finding, 'warning' AS level FROM inv
  WHERE state IS NOT NULL AND state NOT IN ({", ".join(repr(s) for s in KNOWN_INVOICE_STATES)})
UNION ALL SELECT entity_id, 'non_positive_total', 'warning' FROM inv WHERE grand_total IS NOT NULL AND grand_total <= 0
UNION ALL SELECT entity_id, 'paid_without_transaction', 'warning' FROM inv
  WHERE state = 'paid' AND (transaction_id IS NULL OR transaction_id = '')
UNION ALL SELECT entity_id, 'no_order', 'error' FROM inv WHERE order_id IS NULL
"""


def _rounded_cents(half_even: bool) -> Column:
    """Exact ``_cents / _q`` rounded to whole cents with integer arithmetic
    only (no intermediate rounding); expects bigint columns _cents and _q."""
    whole = "(abs(_cents) div abs(_q))"
    rem = "(abs(_cents) % abs(_q))"
    if half_even:
        bump = f"(2 * {rem} > abs(_q) OR (2 * {rem} = abs(_q) AND {whole} % 2 = 1))"
    else:
        bump = f"(2 * {rem} >= abs(_q))"
    mag = f"({whole} + CASE WHEN {bump} THEN 1 ELSE 0 END)"
    return F.expr(f"CAST(signum(_cents) * signum(_q) * {mag} AS DECIMAL(38,0)) / 100")


def money_rounding(spark: SparkSession, base: str) -> DataFrame:
    """Unit price of each invoice line (row total / quantity) rounded both
    ways: half-even as invoices do and half-up as orders do."""
    inv = tables.invoices(spark, base, ["items"])
    lines = inv.select(F.col("entity_id").alias("invoice_id"), F.explode("items").alias("it"))
    staged = lines.select(
        "invoice_id", F.col("it.entity_id").alias("line_id"),
        money.read_number(F.col("it.qty")).try_cast("bigint").alias("_q"),
        (F.col("it.row_total") * 100).cast("bigint").alias("_cents"))
    usable = F.col("_q").isNotNull() & (F.col("_q") != 0) & F.col("_cents").isNotNull()
    return staged.select(
        "invoice_id", "line_id",
        F.when(usable, _rounded_cents(True)).cast("decimal(18,2)").alias("half_even"),
        F.when(usable, _rounded_cents(False)).cast("decimal(18,2)").alias("half_up"),
    )


MONEY_ROUNDING_SQL = f"""
WITH inv AS (SELECT DISTINCT ON (entity_id) * FROM shop_invoices),
l AS (SELECT entity_id AS invoice_id, unnest(items) AS it FROM inv),
n AS (
  SELECT invoice_id, it.entity_id AS line_id,
    TRY_CAST(trunc(TRY_CAST({_strip_sql('it.qty')} AS DOUBLE)) AS BIGINT) AS q,
    CAST(it.row_total * 100 AS HUGEINT) AS c
  FROM l
),
p AS (SELECT *, sign(c) * sign(q) AS s, abs(c) // abs(q) AS w, abs(c) % abs(q) AS r, abs(q) AS b FROM n
      WHERE q IS NOT NULL AND q <> 0 AND c IS NOT NULL)
SELECT n.invoice_id, n.line_id,
  CAST(p.s * (p.w + CASE WHEN 2 * p.r > p.b OR (2 * p.r = p.b AND p.w % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS half_even,
  CAST(p.s * (p.w + CASE WHEN 2 * p.r >= p.b THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS half_up
FROM n LEFT JOIN p ON n.invoice_id = p.invoice_id AND n.line_id = p.line_id
"""


# ---------------------------------------------------------------- payments


def payment_status(paid: Column, ordered: Column) -> Column:
    """captured when paid >= ordered, partially_captured when paid > 0, else
    pending; null amounts count as 0."""
    p, o = money.or_zero(paid), money.or_zero(ordered)
    return (F.when(p >= o, F.lit("captured")).when(p > 0, F.lit("partially_captured"))
            .otherwise(F.lit("pending")))


def payment_plan(spark: SparkSession, base: str, order_map: DataFrame | None = None) -> DataFrame:
    """Payment plan rows of migrated orders."""
    t = _dest_orders(spark, base, ["id", "metadata", "payments"])
    omap = migrated_orders(t) if order_map is None else order_map
    pay = tables.payments(spark, base, ["entity_id", "order_id", "method", "amount_ordered", "amount_paid",
                                        "currency_code", "last_trans_id", *PAYMENT_DETAILS])
    p = match_payments(pay, omap, t)
    return p.select(
        "entity_id", "target_order_id",
        enums.payment_provider(F.col("method")).alias("provider"),
        payment_status(F.col("amount_paid"), F.col("amount_ordered")).alias("status"),
        enums.currency_upper(F.col("currency_code")).alias("currency"),
        F.when(F.col("target_payment_id").isNotNull(), F.lit("skip")).otherwise(F.lit("create")).alias("action"),
        "target_payment_id", "order_id", "amount_paid", "amount_ordered", "last_trans_id", "method", *PAYMENT_DETAILS,
    )


def build_payment_documents(plan: DataFrame) -> DataFrame:
    """Target payments for the rows of a payment plan that it creates, with
    their source details as text (absent where the source has none)."""
    details = {"source_payment_id": "entity_id", "method": "method", **{c: c for c in PAYMENT_DETAILS}}
    return plan.filter(F.col("action") == "create").select(
        "entity_id", "target_order_id", F.col("provider").alias("provider_id"), "status",
        F.col("amount_ordered").cast("decimal(18,2)").alias("amount"), F.col("currency").alias("currency_code"),
        F.col("last_trans_id").alias("transaction_id"),
        text_map({k: F.col(c) for k, c in details.items()}).alias("data"))


def payment_documents(spark: SparkSession, base: str) -> DataFrame:
    """The complete target payment for each payment that the plan creates."""
    return build_payment_documents(payment_plan(spark, base))


_TARGET_PAYMENTS_SQL = """
tmap AS (SELECT metadata['source_order_id'] AS k, min(id) AS tid FROM dest_orders
         WHERE metadata['source_order_id'] IS NOT NULL GROUP BY 1),
tpay AS (SELECT id AS tid, unnest(payments) AS tp FROM dest_orders),
mpay AS (
  SELECT p.entity_id, min(t.tp.id) AS tpid FROM shop_payments p JOIN tmap ON CAST(p.order_id AS VARCHAR) = tmap.k
  JOIN tpay t ON t.tid = tmap.tid AND t.tp.transaction_id = p.last_trans_id
  GROUP BY p.entity_id
)"""

PAYMENT_SYNC_SQL = f"""
WITH {_TARGET_PAYMENTS_SQL}
SELECT p.entity_id, tmap.tid AS target_order_id, {_method_case_sql('p.method')} AS provider,
  CASE WHEN COALESCE(p.amount_paid, 0) >= COALESCE(p.amount_ordered, 0) THEN 'captured'
       WHEN COALESCE(p.amount_paid, 0) > 0 THEN 'partially_captured' ELSE 'pending' END AS status,
  COALESCE(upper(p.currency_code), 'USD') AS currency,
  CASE WHEN mpay.tpid IS NOT NULL THEN 'skip' ELSE 'create' END AS action
FROM shop_payments p JOIN tmap ON CAST(p.order_id AS VARCHAR) = tmap.k
LEFT JOIN mpay ON mpay.entity_id = p.entity_id
"""


def payment_matching(spark: SparkSession, base: str) -> DataFrame:
    """Source payments of migrated orders whose transaction is already on
    that target order."""
    return (payment_plan(spark, base).filter(F.col("target_payment_id").isNotNull())
            .select("entity_id", "target_order_id", "target_payment_id"))


PAYMENT_MATCHING_SQL = f"""
WITH {_TARGET_PAYMENTS_SQL}
SELECT mpay.entity_id, tmap.tid AS target_order_id, mpay.tpid AS target_payment_id
FROM mpay JOIN shop_payments p ON p.entity_id = mpay.entity_id JOIN tmap ON CAST(p.order_id AS VARCHAR) = tmap.k
"""


def payment_metadata(pay: DataFrame) -> DataFrame:
    """Compact payment metadata per order instead of payment records."""
    return pay.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(money.or_zero(F.col("amount_paid"))).cast("decimal(38,2)").alias("amount_paid"),
        F.array_join(F.array_sort(F.collect_set("method")), ",").alias("methods"),
        F.array_join(F.array_sort(F.collect_set("last_trans_id")), ",").alias("transaction_ids"),
    )


def payment_metadata_by_order(spark: SparkSession, base: str) -> DataFrame:
    """Each order's payments grouped as compact metadata."""
    return payment_metadata(tables.payments(spark, base, ["order_id", "amount_paid", "method", "last_trans_id"]))


PAYMENT_METADATA_BY_ORDER_SQL = """
SELECT order_id, count(*) AS payment_count, CAST(sum(COALESCE(amount_paid, 0)) AS DECIMAL(38,2)) AS amount_paid,
  COALESCE(array_to_string(list_sort(list_distinct(list(method))), ','), '') AS methods,
  COALESCE(array_to_string(list_sort(list_distinct(list(last_trans_id))), ','), '') AS transaction_ids
FROM shop_payments GROUP BY order_id
"""


# ---------------------------------------------------------------- reconciliation


def source_invoice_counts(spark: SparkSession, base: str) -> DataFrame:
    return (tables.invoices(spark, base, ["order_id"]).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("source_invoices")))


def invoice_count_compare(spark: SparkSession, base: str) -> DataFrame:
    """Invoices per migrated order: source count against target count."""
    t = _dest_orders(spark, base, ["metadata", "invoices"])
    tgt = (t.select(F.col("metadata").getItem("source_order_id").alias("order_key"),
                    F.size("invoices").cast("bigint").alias("target_count"))
           .filter(F.col("order_key").isNotNull()))
    src = source_invoice_counts(spark, base)
    j = tgt.join(src, tgt.order_key == as_text(src.order_id), "left")
    return j.select(
        tgt.order_key.try_cast("bigint").alias("order_id"),
        F.coalesce(F.col("source_invoices"), F.lit(0)).cast("bigint").alias("source_count"),
        "target_count",
        (F.coalesce(F.col("source_invoices"), F.lit(0)) != F.col("target_count")).alias("differs"),
    )


INVOICE_COUNT_COMPARE_SQL = """
WITH inv AS (SELECT DISTINCT entity_id, order_id FROM shop_invoices),
sc AS (SELECT order_id, count(*) AS n FROM inv GROUP BY order_id),
t AS (SELECT metadata['source_order_id'] AS k, len(invoices) AS tc FROM dest_orders WHERE metadata['source_order_id'] IS NOT NULL)
SELECT TRY_CAST(t.k AS BIGINT) AS order_id, CAST(COALESCE(sc.n, 0) AS BIGINT) AS source_count, CAST(t.tc AS BIGINT) AS target_count,
  COALESCE(sc.n, 0) <> t.tc AS differs
FROM t LEFT JOIN sc ON t.k = CAST(sc.order_id AS VARCHAR)
"""


def reconcile(orders_df: DataFrame, target_orders: DataFrame, invoice_counts: DataFrame) -> DataFrame:
    """Pairs of a source order and its target copy, compared on total and
    invoice / payment counts."""
    t = target_orders.select(F.col("id").alias("target_id"),
                             F.col("metadata").getItem("source_order_id").alias("order_key"),
                             F.col("total").alias("target_total"),
                             F.size("invoices").alias("target_invoices"),
                             F.size("payments").alias("target_payments")).filter(F.col("order_key").isNotNull())
    pairs = orders_df.join(t, as_text(orders_df.entity_id) == t.order_key, "inner")
    pairs = pairs.join(invoice_counts, pairs.entity_id == invoice_counts.order_id, "left")
    diff = (F.col("target_total") - F.col("grand_total")).cast("decimal(19,2)")
    src_inv = F.coalesce(F.col("source_invoices"), F.lit(0)).cast("bigint")
    total_ok = F.coalesce(F.abs(diff) <= F.lit(CENT), F.lit(False))
    return pairs.select(
        "entity_id", "target_id",
        diff.alias("total_diff"),
        total_ok.alias("total_ok"),
        src_inv.alias("source_invoices"),
        F.col("target_invoices").cast("int").alias("target_invoices"),
        F.col("target_payments").cast("int").alias("target_payments"),
        (total_ok & (src_inv == F.col("target_invoices"))).alias("passed"),
    )


def order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every migrated order against its target copy."""
    o = tables.orders(spark, base, ["grand_total"])
    t = _dest_orders(spark, base, ["id", "metadata", "total", "invoices", "payments"])
    return reconcile(o, t, source_invoice_counts(spark, base))


RECONCILIATION_SQL = f"""
{LATEST_ORDERS_SQL},
inv AS (SELECT DISTINCT entity_id, order_id FROM shop_invoices),
sc AS (SELECT order_id, count(*) AS n FROM inv GROUP BY order_id),
recon AS (
  SELECT o.entity_id, d.id AS target_id, CAST(d.total - o.grand_total AS DECIMAL(19,2)) AS total_diff,
    COALESCE(abs(d.total - o.grand_total) <= 0.01, false) AS total_ok,
    CAST(COALESCE(sc.n, 0) AS BIGINT) AS source_invoices, CAST(len(d.invoices) AS INTEGER) AS target_invoices,
    CAST(len(d.payments) AS INTEGER) AS target_payments
  FROM latest_orders o JOIN dest_orders d ON d.metadata['source_order_id'] = CAST(o.entity_id AS VARCHAR)
  LEFT JOIN sc ON sc.order_id = o.entity_id
)"""

ORDER_RECONCILIATION_SQL = f"""
WITH {RECONCILIATION_SQL}
SELECT *, total_ok AND source_invoices = target_invoices AS passed FROM recon
"""


def batch_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Pass / fail summary of the reconciliation of all migrated orders."""
    r = order_reconciliation(spark, base)
    agg = r.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.coalesce(F.sum(F.when(~F.col("passed"), F.abs(F.coalesce(F.col("total_diff"), F.lit(0))))), F.lit(0))
        .cast("decimal(38,2)").alias("failed_amount"),
    )
    rate = F.when(F.col("total") > 0, F.col("passed") / F.col("total") * 100.0).otherwise(F.lit(100.0))
    return agg.select("total", "passed", "failed", "failed_amount", rate.cast("double").alias("pass_rate"))


BATCH_RECONCILIATION_SQL = f"""
WITH {RECONCILIATION_SQL},
r AS (SELECT *, total_ok AND source_invoices = target_invoices AS passed FROM recon)
SELECT count(*) AS total, count(*) FILTER (WHERE passed) AS passed, count(*) FILTER (WHERE NOT passed) AS failed,
  CAST(COALESCE(sum(abs(COALESCE(total_diff, 0))) FILTER (WHERE NOT passed), 0) AS DECIMAL(38,2)) AS failed_amount,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE passed) * 100.0 / count(*) ELSE 100.0 END AS pass_rate
FROM r
"""


def checksum_pass_rate(spark: SparkSession, base: str) -> DataFrame:
    """Pass rate of the total check over all migrated orders, accepted from 95 %."""
    agg = order_reconciliation(spark, base).agg(F.count(F.lit(1)).alias("checked"), F.count_if("total_ok").alias("passed"))
    rate = F.when(F.col("checked") > 0, F.col("passed") / F.col("checked") * 100.0).otherwise(F.lit(100.0))
    return agg.select("checked", "passed", rate.cast("double").alias("pass_rate"),
                      (rate >= CHECKSUM_PASS_THRESHOLD).alias("accepted"))


CHECKSUM_PASS_RATE_SQL = f"""
WITH {RECONCILIATION_SQL},
s AS (SELECT count(*) AS checked, count(*) FILTER (WHERE total_ok) AS passed FROM recon)
SELECT checked, passed, CASE WHEN checked > 0 THEN passed * 100.0 / checked ELSE 100.0 END AS pass_rate,
  checked = 0 OR passed * 100.0 >= 95 * checked AS accepted
FROM s
"""


def migration_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every migrated order, checked for total mismatch, invoice count and
    missing payments; an order with several target copies has a row for each."""
    r = order_reconciliation(spark, base)
    paid_orders = tables.payments(spark, base, ["order_id"]).distinct().withColumn("has_payments", F.lit(True))
    s = r.join(paid_orders, r.entity_id == paid_orders.order_id, "left")
    issues = F.array_compact(F.array(
        F.when(F.col("source_invoices") != F.col("target_invoices"), F.lit("invoice_count")),
        F.when(F.col("has_payments").isNotNull() & (F.col("target_payments") == 0), F.lit("no_payment")),
        F.when(~F.col("total_ok"), F.lit("total_mismatch")),
    ))
    joined = F.array_join(issues, ",")
    return s.select("entity_id", "target_id", joined.alias("issues"), (joined == "").alias("validated"))


MIGRATION_VALIDATION_SQL = f"""
WITH {RECONCILIATION_SQL},
pay AS (SELECT DISTINCT order_id FROM shop_payments),
i AS (
  SELECT recon.entity_id, recon.target_id, concat_ws(',',
    CASE WHEN source_invoices <> target_invoices THEN 'invoice_count' END,
    CASE WHEN pay.order_id IS NOT NULL AND target_payments = 0 THEN 'no_payment' END,
    CASE WHEN NOT total_ok THEN 'total_mismatch' END) AS issues
  FROM recon LEFT JOIN pay ON pay.order_id = recon.entity_id
)
SELECT entity_id, target_id, issues, issues = '' AS validated FROM i
"""
