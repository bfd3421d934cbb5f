"""The mapping spec compiler: nested and indexed targets, first non-empty
sources, defaults, split targets, transforms with arguments, rules, and the
entity specs against the hand-written mapping columns."""

import pytest
from pyspark.sql import functions as F

from shopshift.functions import mapping
from shopshift.functions.mapping import Field, map_fields
from shopshift.functions.text import slugify
from shopshift.plans import categories, customers
from shopshift.sources import tables
from oracle import diff, rows_of_spark


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up source rows: a full one, one with blanks and nulls.
    return spark.createDataFrame(
        [(1, "  Mug  ", "", "+1 555 123 4567", ["12 High St", "Flat 3\nBack door"], "A long name here", None),
         (2, None, "555-000-1111", None, None, "Short", "x")],
        "id bigint, name string, tel string, phone string, street array<string>, title string, code string")


def test_nested_and_indexed_targets(spark, rows):
    spec = {
        "id": Field("meta.source_id"),
        "name": Field("product.title", transform="strip"),
        "title": Field("variants[1].label", transform="truncate(8)"),
        "code": Field("variants[0].code", default="none"),
    }
    out = map_fields(rows, spec).orderBy("meta.source_id").collect()
    assert out[0]["meta"]["source_id"] == 1
    assert out[0]["product"]["title"] == "Mug"
    assert out[1]["product"]["title"] == ""
    assert [v.asDict() for v in out[0]["variants"]] == [{"code": "none", "label": None},
                                                        {"code": None, "label": "A lon..."}]
    assert out[1]["variants"][0]["code"] == "x"
    assert out[1]["variants"][1]["label"] == "Short"


def test_first_non_empty_source_and_default(spark, rows):
    spec = {"tel": Field("phone", source=("tel", "phone"), transform="clean_phone"),
            "name": Field("label", default="unnamed")}
    out = {r["phone"]: r["label"] for r in map_fields(rows, spec).collect()}
    # Row 1: tel is '' so phone is used; row 2: tel is set.
    assert out == {"+15551234567": "  Mug  ", "+15550001111": "unnamed"}


def test_split_targets(spark, rows):
    spec = {"street": Field(("address_1", "address_2", "address_3"), transform="split_street"),
            "title": Field(("line_a", "line_b"))}
    out = {r["address_1"]: r.asDict() for r in map_fields(rows, spec, keep=["id"]).collect()}
    assert out["12 High St"]["address_2"] == "Flat 3"
    assert out["12 High St"]["address_3"] == "Back door"
    assert out[""]["address_2"] == "" and out[""]["line_a"] == "Short" and out[""]["line_b"] == ""


def test_unknown_transform_fails_at_compile_time(rows):
    with pytest.raises(KeyError):
        mapping.compile_spec({"name": Field("n", transform="no_such_transform")}, rows)


def test_registered_transform(spark, rows):
    mapping.register_transform("shout", lambda c, mark="!": F.concat(F.upper(c), F.lit(mark)))
    out = map_fields(rows.filter("id = 2"), {"title": Field("t", transform="shout('?')")}).first()
    assert out["t"] == "SHORT?"


def test_rules(spark):
    df = spark.createDataFrame([("", "Big Mugs", None), ("mugs", "x", True)], "h string, n string, f boolean")
    got = df.select(mapping.if_empty(F.col("h"), slugify(F.col("n"))).alias("h"),
                    mapping.negate(F.col("f")).alias("nf"),
                    mapping.if_rule(F.col("f").isNull(), F.lit("a"), F.lit("b")).alias("r")).collect()
    assert [tuple(r) for r in got] == [("big-mugs", True, "a"), ("mugs", False, "b")]


def test_customer_spec_agrees_with_customer_mapping(spark, sf001):
    by_spec = customers.customers_by_spec(spark, sf001).select("source_id", "email", "phone", "first_name")
    by_hand = customers.customer_mapping(spark, sf001).select(
        "source_id", "email", "phone", F.coalesce("first_name", F.lit("")).alias("first_name"))
    assert not diff(rows_of_spark(by_spec), rows_of_spark(by_hand))
    meta = customers.customers_by_spec(spark, sf001).select("source_id", "metadata.source_id").collect()
    assert all(r[0] == r[1] for r in meta)


def test_address_spec_agrees_with_address_mapping(spark, sf001):
    by_spec = customers.addresses_by_spec(spark, sf001).select("address_id", "address_1", "address_2", "country_code")
    by_hand = customers.address_mapping(spark, sf001).select(
        "address_id", F.trim("address_1").alias("a1"), F.trim("address_2").alias("a2"), "country_code")
    spec_rows = [(r[0], r[1].strip(), r[2].strip(), r[3]) for r in by_spec.collect()]
    assert not diff([tuple(x) for x in rows_of_spark(by_hand)],
                    [tuple(x) for x in rows_of_spark(spark.createDataFrame(spec_rows, by_spec.schema))])


def test_category_spec_agrees_with_category_documents(spark, sf001):
    mapped = categories.categories_by_spec(spark, sf001)
    docs = categories.category_documents(spark, sf001).select(
        "source_id", F.col("handle").alias("d_handle"), F.col("is_internal").alias("d_internal"),
        F.col("description").alias("d_desc"))
    j = mapped.join(docs, "source_id")
    assert j.count() > 0
    assert j.filter(F.col("is_internal") != F.col("d_internal")).count() == 0
    assert j.filter(~F.col("description").eqNullSafe(F.col("d_desc"))).count() == 0
    same_handle = j.filter(F.col("handle") == F.col("d_handle")).count()
    assert same_handle == j.filter(F.col("d_handle").isNotNull()).count()
    assert tables.categories(spark, sf001, ["id"]).count() == mapped.count()
