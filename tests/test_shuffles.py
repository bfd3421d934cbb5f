"""Runs over large tables: wide rows are shuffled once for each thing that needs it, and source tables are read once."""

import re
import threading

import pytest
from pyspark.sql import functions as F

from shopshift.functions import contact, money
from shopshift.plans import billing, orders, run


@pytest.fixture
def plan_of(spark, capsys):
    """The physical plan of a query when no table is small enough to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    yield explain
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles_of(plan, column):
    return sum(f"{column}#" in row for row in re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan))


def test_invoices_and_payments_meet_their_orders_in_one_join(spark, sf0001, plan_of):
    assert shuffles_of(plan_of(billing.invoice_plan(spark, sf0001)), "transaction_id") == 1
    assert shuffles_of(plan_of(billing.payment_plan(spark, sf0001)), "cc_type") == 1


def test_orders_are_read_once_to_find_them_on_the_target(spark, sf0001, plan_of):
    assert len(re.findall(r"Location: .*shop_orders", plan_of(orders.order_matching(spark, sf0001)))) == 1


def test_a_run_finds_out_once_where_products_are(spark, sf0001, tmp_path, monkeypatch):
    calls, find = [], run.product_map_after
    monkeypatch.setattr(run, "product_map_after", lambda *a: calls.append(a) or find(*a))
    run.run_all(spark, sf0001, str(tmp_path / "run"))
    assert len(calls) == 1


def test_phone_numbers_are_cleaned_once_per_row(spark):
    assert str(contact.clean_phone(F.col("phone"))).count("regexp_replace(") == 2


def test_outputs_that_do_not_need_each_other_are_written_at_the_same_time(spark, sf0001, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)  # broken unless two writes have begun before one ends
    monkeypatch.setattr(run.sinks, "write_parquet", lambda df, path: both.wait())
    plan = billing.payment_plan(spark, sf0001).withColumnRenamed("target_payment_id", "target_id")
    run.write_entity_outputs(spark, sf0001, {"payment": plan}, str(tmp_path), "batch")


def test_a_write_that_fails_beside_others_fails_the_run(spark):
    with pytest.raises(ZeroDivisionError):
        run.sinks.side_by_side(spark, lambda: 1 / 0, lambda: None)


def test_numbers_are_read_with_white_space_around_them(spark):
    texts = [" 2 ", "\u00a01.5\n", "2d", "1 2", "", None, "-.5e1", "\t\r\n", "+3.\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(money.read_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [2.0, 1.5, None, None, None, None, -5.0, None, 3.0]
