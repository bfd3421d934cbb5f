"""Applied plans, first loads and written outputs: a second run creates nothing, no category is
its own ancestor, references arrive in the documents, and stopped replays lose nothing."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from oracle import diff, rows_of_spark
from shopshift.plans import categories, deadletters, first_load, orders, products, run, sync, target_tables
from shopshift.sources import sinks, tables
from shopshift.sources.tables import Shops


@pytest.mark.parametrize("apply, plan", [
    (target_tables.category_upsert_apply, categories.category_plan),
    (target_tables.product_upsert_apply, products.product_plan),
    (target_tables.order_upsert_apply, lambda spark, base: orders.order_plan(spark, base, None)),
])
def test_a_second_run_creates_nothing(spark, odd, tmp_path, apply, plan):
    out = str(tmp_path / "target")
    after = apply(spark, odd, out)
    assert after.count() == after.select("id").distinct().count()
    assert plan(spark, odd).filter("action = 'create'").count() > 0
    assert plan(spark, Shops(odd, out)).filter("action = 'create'").count() == 0


def test_no_category_becomes_its_own_ancestor(spark):
    schema = "id string, parent string, old_parent string, updated boolean"
    # Made-up updates: a and b would be each other's parents, c hangs below them, d and e swap places.
    rows = [("root", None, None, False), ("a", "b", "root", True), ("b", "a", None, True), ("c", "a", "root", True),
            ("d", "e", "root", True), ("e", "root", "d", True)]
    found = {r.id: r.parent for r in target_tables.without_new_loops(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"root": None, "a": "root", "b": None, "c": "a", "d": "e", "e": "root"}


def test_a_loop_that_the_target_has_already_stays(spark):
    rows = [("x", "y", "y", False), ("y", "x", "x", True), ("z", "x", None, True)]
    found = target_tables.without_new_loops(spark.createDataFrame(rows, "id string, parent string, old_parent string, updated boolean"))
    assert {tuple(r)[:2] for r in found.collect()} == {("x", "y"), ("y", "x"), ("z", "x")}


def test_updated_products_keep_their_variants(spark, sf001, tmp_path):
    out = str(tmp_path / "target")
    target_tables.product_upsert_apply(spark, sf001, out)
    ids = lambda base: tables.target(spark, base, "dest_products", ["id", F.explode("variants.id").alias("variant")])
    before, after = ids(sf001), ids(Shops(sf001, out))
    assert before.exceptAll(after).count() == 0 and after.count() > before.count()


def test_linked_references_stand_in_the_documents(spark, sf0001, tmp_path):
    out = str(tmp_path / "load")
    links = {r.link: r for r in first_load.empty_target_load(spark, sf0001, out).collect()}
    assert set(links) == {"category_parent", "product_category", "order_customer", "order_line", "invoice_order", "payment_order"}
    assert all(r.references == r.linked + r.missing for r in links.values())
    read = spark.read.parquet
    assert read(f"{out}/categories/documents").filter("parent_category_id is not null").count() == links["category_parent"].linked
    assert read(f"{out}/products/documents").agg(F.sum(F.size("categories"))).first()[0] == links["product_category"].linked
    documents = read(f"{out}/orders/documents")
    assert documents.filter("customer_id is not null").count() == links["order_customer"].linked
    assert documents.agg(F.sum(F.size("items"))).first()[0] == links["order_line"].linked
    known = documents.select(F.col("id").alias("target_order_id"))
    for entity in ("invoice", "payment"):
        written = read(f"{out}/plans/{entity}")
        assert written.count() == links[f"{entity}_order"].linked == written.join(known, "target_order_id").count()


def test_orders_load_without_saved_maps(spark, sf0001, tmp_path):
    shops = tables.with_empty_target(spark, sf0001, str(tmp_path / "empty"))
    found = first_load.order_load(spark, shops, str(tmp_path / "nothing-here"), str(tmp_path / "second"))
    assert found.count() > 0 and found.filter("customer_id is not null or linked_lines > 0").count() == 0


def test_single_plans_write_what_belongs_to_them(spark, sf0001, tmp_path):
    read = spark.read.parquet
    for entity, job in (("product", sync.product_sync), ("order", sync.order_sync), ("payment", sync.payment_sync)):
        out = str(tmp_path / entity)
        rows = job(spark, sf0001, out=out)
        plan = read(f"{out}/plans/{entity}")
        landed = plan.filter(F.col("action").isin("create", "update", "skip")).count()
        assert rows.count() == plan.count() and read(f"{out}/id_maps").count() == landed
        assert spark.read.json(f"{out}/report").first()["processed"] == plan.count()
        failed = plan.filter("action = 'failed'").count()
        assert not failed or read(f"{out}/quarantine").count() == failed
    assert read(f"{tmp_path}/product/products/documents").filter("metadata['migration_batch_id'] is null").count() == 0


def test_a_stopped_replay_loses_and_doubles_nothing(spark, sf001, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    retryable = deadletters.replay(tables.read_table(spark, sf001, "dead_letters"))
    fails = retryable.filter("not succeeded").count()
    with monkeypatch.context() as stop:
        stop.setattr(sinks, "append_json", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the log")))
        with pytest.raises(RuntimeError):
            deadletters.run_replay(spark, sf001, store, "one")
    before = tables.read_table(spark, sf001, "dead_letters").drop("errors")
    assert not diff(rows_of_spark(deadletters.quarantined(spark, sf001, store).drop("errors")), rows_of_spark(before))
    for _ in range(2):  # the second call finds the batch done
        assert deadletters.run_replay(spark, sf001, store, "one").count() == retryable.count()
    left = deadletters.quarantined(spark, sf001, store)
    finals = tables.read_table(spark, sf001, "dead_letters").filter("final_failure").count()
    assert left.count() == finals + fails > finals
    deadletters.run_replay(spark, sf001, store, "two")
    assert deadletters.replay_log(spark, store).count() == 2


def test_exports_are_read_back_as_written(spark, sf001, tmp_path):
    rows = tables.read_table(spark, sf001, "dead_letters")
    found = deadletters.quarantine_csv_export(spark, sf001, str(tmp_path))
    flat = deadletters.quarantine_flat(rows, deadletters.record_keys(rows))
    blank = lambda df: df.select([F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in df.columns])  # CSV has no null texts
    assert not diff(rows_of_spark(blank(found)), rows_of_spark(blank(flat)))
    assert deadletters.quarantine_json_export(spark, sf001, out=str(tmp_path)).count() == rows.count()
    assert any(name.endswith(".csv") for name in os.listdir(tmp_path / "csv"))


def test_a_lookup_by_sku_reads_the_filtered_column(spark, sf001, tmp_path):
    out = str(tmp_path / "skus")
    products.write_sku_tables(spark, sf001, out)
    found = products.product_lookup(spark, sf001, ["GC-0050", None, " "], out)
    assert [r.source_id for r in found.collect()] == [501]
    assert "PushedFilters: [IsNotNull(sku), EqualTo(sku,GC-0050)]" in found._jdf.queryExecution().toString()


def test_totals_sum_up_the_report(spark, sf0001, tmp_path):
    total = run.run_totals(spark, sf0001, str(tmp_path / "run")).first()
    report = spark.read.json(str(tmp_path / "run" / "report")).filter("entity <> 'total'")
    assert total.processed == report.agg(F.sum("processed")).first()[0]
    with pytest.raises(AnalysisException):  # a run's folder is never written twice
        run.run_totals(spark, sf0001, str(tmp_path / "run"))


def test_categories_of_a_level_are_ranked_among_their_siblings(spark, sf001):
    found = categories.category_level_scan(spark, sf001, level=3)
    rows = tables.categories(spark, sf001, ["parent_id", "position", "level"]).filter("level = 3").collect()
    siblings = {}
    for r in sorted(rows, key=lambda r: (r.position or 0, r.id)):
        siblings.setdefault(r.parent_id, []).append(r.id)
    assert {(r.category_id, r["rank"]) for r in found.collect()} == {(k, n) for ids in siblings.values() for n, k in enumerate(ids, 1)}
