"""Golden rows for the column functions: null, empty, white space, non-ASCII
and boundary values, with expected results worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopshift.functions import contact, enums, money, text


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip(spark):
    got = apply(spark, text.strip, [None, "", "  a b \t\n", " x　", " y z "])
    assert got == [None, "", "a b", "x", "y z"]


def test_is_blank(spark):
    assert apply(spark, text.is_blank, [None, "", "   ", "a"]) == [True, True, True, False]


def test_slugify(spark):
    got = apply(spark, text.slugify, ["Hello World_Foo", "  --Ünïcode & Co!! ", "", "___", None, "a--b  c"])
    assert got == ["hello-world-foo", "ncode-co", None, None, None, "a-b-c"]


def test_clean_sku(spark):
    got = apply(spark, text.clean_sku, [" ab c/d-é_1 ", "GC-0050", None, "  "])
    assert got == ["abcd-_1", "GC-0050", None, ""]


def test_title_case(spark):
    got = apply(spark, text.title_case, ["o'keefe-smith", "mcDONALD 3rd", "élodie", None, ""])
    assert got == ["O'Keefe-Smith", "Mcdonald 3Rd", "Élodie", None, ""]


def test_capitalize(spark):
    assert apply(spark, text.capitalize, ["cOLOR", "s", ""]) == ["Color", "S", ""]


def test_truncate_words(spark):
    got = apply(spark, lambda c: text.truncate_words(c, 12), ["the quick brown fox", "short", "abcdefghijklmnop"])
    assert got == ["the...", "short", "abcdefghi..."]


def test_to_boolean(spark):
    got = apply(spark, text.to_boolean, ["yes", " On ", "0", "2.5", "false", None, "abc", "0.0", "Y"])
    assert got == [True, True, False, True, False, False, False, False, True]


def test_html_to_lines(spark):
    html = "<p>Hello&nbsp;&amp; <b>world</b></p><script>x()</script>\n<p>  a  b </p>"
    assert apply(spark, text.html_to_lines, [html, None]) == ["Hello\xa0& world\na\nb", None]


def test_html_to_flat_text(spark):
    html = "<html><head><title>T</title></head><body><p>Hi   there</p><style>p{}</style>&lt;ok&gt;</body></html>"
    assert apply(spark, text.html_to_flat_text, [html, None, ""]) == ["Hi there<ok>", None, ""]


def test_remove_sales_phrases(spark):
    got = apply(spark, text.remove_sales_phrases, ["Great bag. BUY NOW! Free shipping today", "Buy nowhere"])
    assert got == ["Great bag. ! today", "Buy nowhere"]


def test_clean_email(spark):
    assert apply(spark, contact.clean_email, ["  John.Doe@Example.COM ", None]) == ["john.doe@example.com", None]


def test_email_valid(spark):
    got = apply(spark, contact.email_valid, ["a.b+c@x.io", "no-at.example.com", "a@b", "a@b.c", "ü@x.com"])
    assert got == [True, False, False, False, False]


def test_clean_phone(spark):
    got = apply(spark, contact.clean_phone,
                ["(555) 123-4567", "+44 20 7946 0958", "0044 20", "1-800-555-0199", "", None, "abc"])
    assert got == ["+15551234567", "+442079460958", "4420", "+18005550199", None, None, None]


def test_province_code(spark):
    df = spark.createDataFrame(
        [(0, "CA-QC", None, "ca"), (1, None, "New York", "us"), (2, None, "!!!", "us"), (3, None, None, "us")],
        "i int, code string, name string, cc string")
    got = [r[0] for r in df.orderBy("i").select(
        contact.province_code(F.col("code"), F.col("name"), F.col("cc"))).collect()]
    assert got == ["ca-qc", "us-newyork", "us-unknown", None]


def test_postcode_matches(spark):
    df = spark.createDataFrame(
        [(0, "12345", "US"), (1, "1234", "US"), (2, "K1A 0B1", "CA"), (3, "  ", "NL"), (4, "1011 AB", "NL")],
        "i int, pc string, cc string")
    got = [r[0] for r in df.orderBy("i").select(contact.postcode_matches(F.col("pc"), F.col("cc"))).collect()]
    assert got == [True, False, True, False, True]


def test_money_rounding(spark):
    vals = [Decimal("2.345"), Decimal("2.355"), Decimal("-2.345"), None]
    assert apply(spark, money.half_up, vals, "decimal(38,10)") == [
        Decimal("2.35"), Decimal("2.36"), Decimal("-2.35"), None]
    assert apply(spark, money.half_even, vals, "decimal(38,10)") == [
        Decimal("2.34"), Decimal("2.36"), Decimal("-2.34"), None]


def test_quantity(spark):
    assert apply(spark, money.quantity, ["2.0000", " 2 ", "1.5000", "abc", None, "-3"]) == [2, 2, 1, 0, 0, -3]


def test_price_to_minor_units(spark):
    df = spark.createDataFrame(
        [(0, Decimal("19.99"), "usd"), (1, Decimal("19.99"), "eur"), (2, None, "usd"), (3, Decimal("0.0050"), "usd")],
        "i int, p decimal(18,4), c string")
    got = [r[0] for r in df.orderBy("i").select(money.price_to_minor_units(F.col("p"), F.col("c"))).collect()]
    assert got == [1999, 19, 0, 0]


@pytest.mark.parametrize("fn, cases", [
    (enums.order_status, {"complete": "completed", "Complete": "pending", "closed": "archived",
                          "canceled": "cancelled", "holded": "pending", None: "pending"}),
    (enums.invoice_status, {"paid": "posted", "Paid": "draft", "refunded": "refunded", None: "draft"}),
    (enums.payment_provider, {"paypal_express": "paypal", "CreditCard": "manual", "creditcard": "stripe",
                              "purchaseorder": "manual"}),
])
def test_vocabulary_maps(spark, fn, cases):
    keys = list(cases)
    assert apply(spark, fn, keys) == [cases[k] for k in keys]
