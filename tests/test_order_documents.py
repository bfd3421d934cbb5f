"""Order documents: links to products and customers, and how the work is spread."""

from pyspark.sql import functions as F

from shopshift.plans import order_documents

ADDRESS = ("named_struct('firstname', 'A', 'lastname', 'B', 'company', 'C', 'street', array('S 1'), 'country_id', 'US', 'region_code', 'CA', "
           "'region', 'California', 'city', 'D', 'postcode', '12345', 'telephone', '0123456789', 'email', 'a@b.example')")


def planned(spark, n, customer, product):
    """Made-up plan rows of ``n`` created orders with two lines each; the second product is on no target."""
    line = lambda p: (f"named_struct('product_id', {p}, 'price', 2.5BD, 'qty_ordered', ' 2 ', 'item_id', id, 'name', 'N', 'sku', 'K', "
                      "'product_type', 'simple')")
    return spark.range(n).selectExpr(
        "id AS entity_id", "'create' AS action", "'pending' AS target_status", f"{customer} AS customer_id", "'a@b.example' AS customer_email",
        f"array({line(product)}, {line('-1L')}, {line(product)}) AS items", "cast(id AS string) AS increment_id", "'usd' AS order_currency_code",
        *[f"10.00BD AS {c}" for c in ("grand_total", "subtotal", "tax_amount", "shipping_amount", "discount_amount")],
        f"{ADDRESS} AS billing_address", f"{ADDRESS} AS shipping_address", "timestamp'2024-01-01' AS created_at", "timestamp'2024-01-01' AS updated_at")


def test_orders_of_one_customer_and_product_are_spread(spark):
    """Orders that share their customer, have none, or share a product do not end in one task."""
    products = spark.createDataFrame([("5", "variant_5")], "source_key string, variant_id string")
    customers = spark.createDataFrame([("7", "cus_7")], "cust_key string, target_customer_id string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        for customer, found in (("7L", "cus_7"), ("cast(null AS bigint)", None)):
            docs = order_documents.build_documents(planned(spark, 800, customer, "5L"), products, customers, "b").withColumn("task", F.spark_partition_id())
            rows = docs.select("customer_id", "items", "task").collect()
            assert len(rows) == 800 and {r.customer_id for r in rows} == {found}
            assert all([i.variant_id for i in r["items"]] == ["variant_5"] * 2 and r["items"][0].quantity == 2 for r in rows)
            tasks = [r.task for r in rows]
            assert max(map(tasks.count, set(tasks))) < 400
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
