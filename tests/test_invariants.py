"""Invariants of the jobs: routed parts add up to the input, plans hold each
source row once, a rerun on its own result creates nothing, trees with
cycles are walked exactly, positions are exact, a stopped and restarted
stream ends where one run ends, and a run writes what it reports."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopshift.functions import contact
from shopshift.operators.match import unique_lookup
from shopshift.operators.ordering import with_position
from shopshift.operators.quarantine import record_id
from shopshift.plans import categories, customers, incremental, run, sync
from shopshift.sources import tables
from shopshift.streaming import orders as order_streams
from oracle import diff, duck, rows_of_spark, rows_of_sql


def test_customer_split_adds_up(spark, sf001):
    split = customers.customer_split(spark, sf001)
    ids = tables.customers(spark, sf001, ["id"])
    assert split.count() == ids.count() == split.select("source_id").distinct().count()
    routes = {r["route"] for r in split.select("route").distinct().collect()}
    assert routes <= {"valid", "quarantine", "skipped"}


def test_each_plan_holds_each_source_row_once(spark, sf001):
    plans = run.entity_plans(spark, sf001)
    for entity, plan in plans.items():
        key = run.SOURCE_ID[entity]
        n, distinct = plan.agg(F.count(F.lit(1)), F.countDistinct(key)).first()
        assert n == distinct, entity


def test_customer_rerun_creates_nothing(spark, sf001):
    plan = customers.customer_plan(spark, sf001)
    target = tables.target(spark, sf001, "dest_customers", ["id", "email", *customers.UPDATE_FIELDS])
    after = customers.apply_customer_plan(plan, target)
    by_email = unique_lookup(after, contact.clean_email(F.col("email")), "id", "match_email", "target_id")
    again = customers.plan_customers(tables.customers(spark, sf001), by_email)
    assert plan.filter("action = 'create'").count() > 0
    assert again.filter("action = 'create'").count() == 0
    before = plan.groupBy("action").count().collect()
    later = {r["action"]: r["count"] for r in again.groupBy("action").count().collect()}
    moved = sum(r["count"] for r in before if r["action"] in ("create", "update"))
    assert later.get("update", 0) == moved


def test_descendants_on_cycles_and_self_parents(spark):
    # Made-up edges: a tree 10 -> 11 -> 12, a cycle through the start node
    # 5 -> 6 -> 7 -> 5, a self parent 8, and a 2-cycle 20 <-> 21 nobody reaches.
    edges = spark.createDataFrame(
        [(10, None), (11, 10), (12, 11), (13, 10), (5, 7), (6, 5), (7, 6), (8, 8), (20, 21), (21, 20)],
        "id bigint, parent_id bigint")
    roots = spark.createDataFrame([(10,), (5,), (8,)], "id bigint")
    got = {(r["id"], r["depth"]) for r in categories.descendants(edges, roots).collect()}
    assert got == {(10, 0), (11, 1), (12, 2), (13, 1), (5, 0), (6, 1), (7, 2), (8, 0)}


def test_with_position_is_exact(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1009).alias("k"), F.col("id").alias("t"))
    got = with_position(df, "k", tiebreak=["t"], partitions=16)
    want = df.withColumn("want", F.row_number().over(Window.orderBy("k", "t")))
    bad = got.join(want, ["k", "t"]).filter(F.col("position") != F.col("want")).count()
    assert bad == 0
    assert got.count() == 5000


def _split_orders(spark, base, folder, parts=3):
    """Write the order extract as ``parts`` groups of files, in
    ``extracted_at`` order, into numbered folders below ``folder``."""
    o = spark.read.parquet(tables.table_path(base, "shop_orders"))
    ts = F.unix_micros(F.col("extracted_at"))
    bounds = o.select(ts.alias("u")).approxQuantile("u", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (ts >= F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            cond = cond & (ts < F.lit(int(edges[i + 1])))
        path = os.path.join(folder, f"part{i}")
        o.filter(cond).write.parquet(path)
        out.append(path)
    return out


def _copy_into(spark, part, source_dir):
    spark.read.parquet(part).write.mode("append").parquet(source_dir)


def test_delta_stream_restart_equals_one_run(spark, sf0001, tmp_path):
    parts = _split_orders(spark, sf0001, str(tmp_path / "parts"))
    src = str(tmp_path / "source")
    table = str(tmp_path / "table")
    _copy_into(spark, parts[0], src)
    order_streams.sync_order_stream(spark, src, table, max_files_per_trigger=2).count()
    for p in parts[1:]:
        _copy_into(spark, p, src)
    restarted = order_streams.sync_order_stream(spark, src, table, max_files_per_trigger=2)
    once = order_streams.sync_order_stream(spark, src, str(tmp_path / "table-once"))
    assert not diff(rows_of_spark(restarted), rows_of_spark(once))
    want = rows_of_sql(duck(sf0001), order_streams.ORDER_DELTA_STREAM_SQL)
    assert not diff(rows_of_spark(restarted), want)
    marks = order_streams.stream_marks(spark, table)
    assert marks.count() >= 2
    # A restart with nothing new changes nothing.
    again = order_streams.sync_order_stream(spark, src, table)
    assert not diff(rows_of_spark(again), want)


def test_dedup_stream_restart_equals_one_run(spark, sf0001, tmp_path):
    parts = _split_orders(spark, sf0001, str(tmp_path / "parts"))
    src = str(tmp_path / "source")
    out = str(tmp_path / "versions")
    _copy_into(spark, parts[0], src)
    order_streams.dedup_order_stream(spark, src, out).count()
    for p in parts[1:]:
        _copy_into(spark, p, src)
    restarted = order_streams.dedup_order_stream(spark, src, out)
    want = rows_of_sql(duck(sf0001), order_streams.ORDER_DEDUP_STREAM_SQL)
    assert not diff(rows_of_spark(restarted), want)


def test_migrate_all_writes_what_it_reports(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    report = {r["entity"]: r.asDict() for r in run.migrate_all(spark, sf0001, out=out).collect()}
    dry = {r["entity"]: r.asDict() for r in run.dry_run(spark, sf0001).collect()}
    assert report == dry
    for entity in run.ENTITY_ORDER:
        plan = spark.read.parquet(f"{out}/plans/{entity}")
        assert plan.count() == report[entity]["processed"]
    ids = spark.read.parquet(f"{out}/id_maps")
    n, distinct = ids.agg(F.count(F.lit(1)), F.countDistinct("entity", "source_id")).first()
    assert n == distinct
    landed = sum(r["created"] + r["updated"] for r in report.values())
    assert n >= landed
    # Every failed row is in the quarantine, and its stored record parses back.
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == sum(r["failed"] for r in report.values())
    failed_customers = {r[0] for r in spark.read.parquet(f"{out}/plans/customer")
                        .filter("action = 'failed'").select(F.col("source_id").cast("string")).collect()}
    stored = {r[0] for r in q.filter("entity_type = 'customer'")
              .select(F.from_json("source_data", "source_id string")["source_id"]).collect()}
    assert stored == failed_customers
    # Created orders have documents; failed orders carry their reasons; every
    # quarantined row has a retry decision.
    docs = spark.read.parquet(f"{out}/orders/documents")
    assert docs.count() == report["order"]["created"]
    orders_q = q.filter("entity_type = 'order'")
    assert orders_q.filter(F.size("errors") == 0).count() == 0
    assert spark.read.parquet(f"{out}/retry_schedule").count() == q.count()
    checks = {r[0] for r in q.filter("entity_type = 'customer'").select(F.explode("errors.field")).collect()}
    assert checks and checks <= {"missing_email", "missing_firstname", "missing_lastname", "invalid_email",
                                 "invalid_phone", "business_rule", "email"}
    cat_docs = spark.read.parquet(f"{out}/categories/documents")
    assert cat_docs.count() == cat_docs.select("id").distinct().count() > 0
    prod_docs = spark.read.parquet(f"{out}/products/documents")
    assert prod_docs.count() == report["product"]["created"] + report["product"]["updated"]
    assert spark.read.parquet(f"{out}/reports/address_stats").filter("owner_id IS NULL").first()["total"] \
        == report["address"]["processed"]


def test_dry_run_writes_nothing(spark, sf0001):
    root = spark.conf.get("spark.checkpoint.dir")

    def files():
        return sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs)

    before = files()
    run.dry_run(spark, sf0001).collect()
    assert files() == before


def test_marks_resume_from_latest(spark, sf0001, tmp_path):
    state = str(tmp_path / "marks")
    incremental.high_water_mark(spark, sf0001, state).collect()
    resumed = incremental.high_water_mark(spark, sf0001, state)
    rows = resumed.collect()
    assert sorted(r["entity"] for r in rows) == ["customer", "invoice", "order", "payment", "product"]
    assert spark.read.parquet(f"{state}/marks").count() == 10


def test_record_id_reads_only_objects(spark):
    # Made-up stored records: a whole one, a truncated one, null, and a list.
    df = spark.createDataFrame([('{"id": 7, "sku": "A"}',), ('{"id": 8, "sku', ), (None,), ("[1, 2]",)],
                               "source_data string")
    assert [r[0] for r in df.select(record_id(F.col("source_data"))).collect()] == ["7", None, None, None]


def test_order_documents_carry_the_mapped_lines(spark, sf001):
    from shopshift.plans import order_documents, orders

    docs = order_documents.order_documents(spark, sf001)
    plan = sync.order_sync(spark, sf001, since=None)
    assert docs.count() == plan.filter("action = 'create'").count() == docs.select("id").distinct().count()
    doc_lines = docs.select("entity_id", F.explode("items").alias("l")).select(
        "entity_id", "l.variant_id", "l.quantity", "l.unit_price", "l.total")
    created = plan.filter("action = 'create'").select("entity_id")
    want = orders.order_items_mapping(spark, sf001).join(created, "entity_id").select(
        "entity_id", "variant_id", "quantity", "unit_price", "total")
    assert not diff(rows_of_spark(doc_lines), rows_of_spark(want))
    bad = docs.filter(F.col("metadata")["source_order_id"] != F.col("entity_id").cast("string")).count()
    assert bad == 0


def test_category_documents_follow_the_plan(spark, sf001):
    docs = categories.category_documents(spark, sf001)
    plan = sync.category_sync(spark, sf001)
    landed = plan.filter(F.col("action").isin("create", "update"))
    targets = landed.select(F.coalesce("target_id", F.concat(F.lit("new:"), F.col("source_id"))).alias("t"))
    assert docs.count() == docs.select("id").distinct().count() == targets.distinct().count()
    kept = docs.join(landed.select("source_id", F.col("target_id").alias("t")), "source_id")
    assert kept.filter(F.col("t").isNotNull() & (F.col("t") != F.col("id"))).count() == 0
    winners = landed.filter(F.col("target_id").isNotNull()).groupBy("target_id").agg(F.max("source_id").alias("w"))
    got = docs.filter("action = 'update'").select(F.col("id").alias("target_id"), F.col("source_id").alias("w"))
    assert not diff(rows_of_spark(got), rows_of_spark(winners))
    assert docs.filter(F.col("metadata")["source_id"] != F.col("source_id").cast("string")).count() == 0
    assert docs.filter((F.col("depth") == 1) & F.col("parent_category_id").isNotNull()).count() == 0


def test_quarantine_export_parses_records(spark, sf001):
    from shopshift.plans import deadletters

    got = deadletters.quarantine_json_export(spark, sf001).select(
        "entity_type", "batch_id", "attempts", F.size("errors").alias("n"), "record_id")
    want = rows_of_sql(duck(sf001), """
        SELECT entity_type, batch_id, attempts, COALESCE(len(errors), 0),
          CASE WHEN ltrim(source_data) LIKE '{%' AND json_valid(source_data)
               THEN json_extract_string(source_data, '$.id') END
        FROM dead_letters""")
    assert not diff(rows_of_spark(got), want)


def test_customer_split_written_parts_add_up(spark, sf0001, tmp_path):
    out = str(tmp_path / "split")
    routed = customers.write_customer_split(spark, sf0001, out, "batch-1")
    valid = spark.read.parquet(f"{out}/customers/valid")
    held = spark.read.parquet(f"{out}/quarantine")
    skipped = routed.filter("route = 'skipped'").count()
    assert valid.count() + held.count() + skipped == tables.customers(spark, sf0001, ["id"]).count()
    assert held.filter(F.size("errors") == 0).count() == 0
    assert {r[0] for r in held.select("batch_id").distinct().collect()} == {"batch-1"}


def test_load_id_map_reads_a_run_or_nothing(spark, sf0001, tmp_path):
    from shopshift.operators.ids import load_id_map

    assert load_id_map(spark, str(tmp_path / "nothing-here")).count() == 0
    out = str(tmp_path / "run")
    run.migrate_all(spark, sf0001, out=out).collect()
    maps = load_id_map(spark, f"{out}/id_maps")
    orders_only = load_id_map(spark, f"{out}/id_maps", "order")
    assert maps.count() > orders_only.count() > 0
    assert {r[0] for r in orders_only.select("entity").distinct().collect()} == {"order"}


def test_option_fallback(spark, sf001):
    from shopshift.plans import products

    docs = products.product_full_mapping(spark, sf001)
    assert docs.filter(F.size("options") == 0).count() == 0
    plain = products.product_documents(spark, sf001)
    without = plain.filter(F.size("options") == 0).select("source_id")
    filled = docs.join(without, "source_id")
    assert filled.count() > 0
    row = filled.first()
    assert [(o["title"], list(o["values"])) for o in row["options"]] == [("Default", ["Default"])]
    assert all(v["options"] == {"Default": "Default"} for v in row["variants"])
    given = (("color", ("red", "blue")), ("size", ("S", "M")))
    one = products.with_option_fallback(plain.join(without, "source_id"), fallback=given).first()
    assert [(o["title"], list(o["values"])) for o in one["options"]] == [("color", ["red", "blue"]), ("size", ["S", "M"])]
    assert all(v["options"] == {"color": "red", "size": "S"} for v in one["variants"])


def test_variants_fit_the_options_of_their_product(spark, sf001):
    from shopshift.plans import products

    docs = products.product_full_mapping(spark, sf001).select("source_id", "options", "variants").collect()
    assert sum(len(d["variants"]) > 1 for d in docs) > 0
    for d in docs:
        offered = {o["title"]: o["values"] for o in d["options"]}
        assert d["variants"] and len(offered) == len(d["options"])
        for v in d["variants"]:
            assert set(v["options"]) == set(offered)
            assert all(label in offered[title] for title, label in v["options"].items())


def test_customer_subset_equals_the_full_plan_rows(spark, sf001):
    full = sync.customer_sync(spark, sf001)
    some = [r[0] for r in full.orderBy("source_id").select("source_id").take(3)] + [77]
    subset = customers.customer_subset_sync(spark, sf001, some)
    want = full.filter(F.col("source_id").isin(*some))
    assert not diff(rows_of_spark(subset), rows_of_spark(want))


def test_union_quarantine_matches_columns_by_name(spark):
    from shopshift.operators.quarantine import union_quarantine

    a = spark.createDataFrame([("order", "x")], "entity_type string, batch_id string")
    b = spark.createDataFrame([("k", "product")], "source_data string, entity_type string")
    rows = {tuple(r) for r in union_quarantine([a, b]).select("entity_type", "batch_id", "source_data").collect()}
    assert rows == {("order", "x", None), ("product", None, "k")}


def test_latest_reports_pick_the_newest_run_per_kind(spark, tmp_path):
    import json

    # Made-up run reports of two kinds, two runs each.
    root = tmp_path / "runs"
    reports = {"migrate-all-20250101T000000-aaaa0001": [{"entity": "order", "processed": 1}],
               "migrate-all-20250102T000000-aaaa0002": [{"entity": "order", "processed": 2}],
               "order-migration-20250103T000000-bbbb0001": [{"entity": "order", "processed": 3}],
               "order-migration-20241231T235959-bbbb0002": [{"entity": "order", "processed": 4}]}
    for run_name, rows in reports.items():
        d = root / run_name / "report"
        d.mkdir(parents=True)
        (d / "part-00000.json").write_text("\n".join(json.dumps(r) for r in rows))
    got = {(r["kind"], r["processed"]) for r in run.latest_reports(spark, str(root)).collect()}
    assert got == {("migrate-all", 2), ("order-migration", 3)}


def test_customer_attribute_pivot_against_sql(spark, sf001, odd):
    for base in (sf001, odd):
        got = customers.customer_attributes(spark, base).select(
            "source_id", "date_of_birth", "tax_number",
            F.array_join(F.array_sort(F.transform(F.map_entries("metadata"),
                                                  lambda e: F.concat(e["key"], F.lit("="), e["value"]))), ";"))
        want = rows_of_sql(duck(base), """
            WITH c AS (SELECT DISTINCT ON (id) id, custom_attributes FROM shop_customers),
            a AS (SELECT id, generate_subscripts(custom_attributes, 1) AS i, unnest(custom_attributes) AS a FROM c),
            k AS (SELECT id, i, a.attribute_code AS code, a.value AS v FROM a
                  WHERE a.attribute_code IS NOT NULL AND a.attribute_code <> '' AND a.value IS NOT NULL),
            l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY id, code ORDER BY i DESC) = 1),
            m AS (SELECT id, CASE code WHEN 'gender' THEN 'gender' WHEN 'newsletter' THEN 'subscribed_to_newsletter'
                    WHEN 'created_at' THEN 'source_created_at' WHEN 'updated_at' THEN 'source_updated_at'
                    ELSE 'custom_' || code END AS mk, v FROM l WHERE code NOT IN ('dob', 'taxvat'))
            SELECT c.id,
              (SELECT v FROM l WHERE l.id = c.id AND code = 'dob'),
              (SELECT v FROM l WHERE l.id = c.id AND code = 'taxvat'),
              COALESCE((SELECT string_agg(mk || '=' || v, ';' ORDER BY mk || '=' || v) FROM m WHERE m.id = c.id), '')
            FROM c""")
        assert not diff(rows_of_spark(got), want)


def test_address_held_by_two_customers_is_planned_once(spark, sf0001, tmp_path):
    # Made-up customers: address 900 appears under the two customers with the smallest ids.
    base = str(tmp_path / "tables")
    cust = spark.read.parquet(tables.table_path(sf0001, "shop_customers"))
    low, high = [r[0] for r in cust.select("id").distinct().orderBy("id").take(2)]
    addr = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name)
                      for f in cust.schema["addresses"].dataType.elementType.fields])
    made = (cust.filter(F.col("id").isin(low, high)).dropDuplicates(["id"])
            .withColumn("addresses", F.array(addr.withField("id", F.lit(900).cast("bigint"))
                                             .withField("city", F.lit("Springfield")))))
    made.write.parquet(tables.table_path(base, "shop_customers"))
    spark.read.parquet(tables.table_path(sf0001, "dest_customers")).write.parquet(
        tables.table_path(base, "dest_customers"))
    plan = sync.address_sync(spark, base).collect()
    assert [(r["address_id"], r["owner_id"]) for r in plan] == [(900, low)]


def test_address_rerun_creates_nothing(spark, sf001):
    plan = customers.address_plan(spark, sf001)
    target = tables.target(spark, sf001, "dest_customers")
    after = customers.apply_address_plan(plan, target)
    again = customers.plan_addresses(customers.addresses(spark, sf001),
                                     customers.target_customers_by_email(spark, sf001),
                                     after.select("id", "addresses"))
    counts = {r["action"]: r["count"] for r in plan.groupBy("action").count().collect()}
    later = {r["action"]: r["count"] for r in again.groupBy("action").count().collect()}
    assert counts.get("create", 0) > 0
    assert later.get("create", 0) == 0
    assert later.get("update", 0) == counts.get("create", 0) + counts.get("update", 0)
    before_n = target.select(F.explode("addresses")).count()
    after_n = after.select(F.explode("addresses")).count()
    assert after_n == before_n + counts["create"]
    assert after.count() == target.count()
    ids = after.select(F.explode("addresses.id").alias("i"))
    assert ids.count() == ids.distinct().count()


def test_descendants_of_a_deep_tree(spark):
    edges = spark.range(150).selectExpr("id", "nullif(id - 1, -1) as parent_id")
    found = categories.descendants(edges, spark.createDataFrame([(0,)], "id bigint"))
    assert found.agg(F.count("*"), F.max("depth")).first()[:] == (150, 149)


def test_numbers_streets_and_days_by_hand(spark):
    from shopshift.functions import money, text
    from shopshift.plans import orders

    df = spark.createDataFrame([("2d",), ("0x1p3",), (" 2 ",), ("1.5000",), ("-3.",), ("abc",), (None,)], "t string")
    got = [r[:] for r in df.select(money.quantity(F.col("t")), text.to_boolean(F.col("t"))).collect()]
    assert got == [(0, False), (0, False), (2, True), (1, True), (-3, True), (0, False), (0, False)]
    street = spark.createDataFrame([(["Mill Lane 1", None, "Floor 2\nDoor 3"],)], "s array<string>")
    assert street.select(customers.street_lines(F.col("s"))).first()[0] == ["Mill Lane 1", "Floor 2", "Door 3"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = spark.sql("select timestamp'2024-03-01 23:30:00+00:00' as t").select(orders.utc_day(F.col("t")).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == "2024-03-01"


def test_run_documents_refer_to_what_the_run_creates(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    run.migrate_all(spark, sf0001, out=out)
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    maps = read("id_maps")
    placed = maps.where("entity = 'product'").select(F.col("source_id").cast("bigint").alias("product_id"))
    created = read("plans/order").where("action = 'create'")
    lines = created.select("entity_id", F.explode("items").alias("i")).select("entity_id", "i.product_id")
    wanted = lines.join(placed.distinct(), "product_id", "left_semi").count()
    docs = read("orders/documents")
    assert docs.select(F.sum(F.size("items"))).first()[0] >= wanted > 0
    known = maps.where("entity = 'customer'").select(F.col("source_id").cast("bigint").alias("customer_id")).distinct()
    of_known = created.join(known, "customer_id", "left_semi").select("entity_id")
    assert docs.join(of_known, "entity_id").where("customer_id is null").count() == 0
    nested = read("plans/category").where("action in ('create', 'update')").select("source_id", "parent_id")
    nested = nested.join(nested.select(F.col("source_id").alias("parent_id")), "parent_id", "left_semi").select("source_id")
    assert read("categories/documents").join(nested, "source_id").where("parent_category_id is null").count() == 0
    for derived, table in (("payments", tables.payments), ("invoices", tables.invoices)):
        real = table(spark, sf0001, ["order_id"]).select(F.col("order_id").alias("entity_id"))
        assert read(f"orders/{derived}").join(real, "entity_id", "left_semi").count() == 0
