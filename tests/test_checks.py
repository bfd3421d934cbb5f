"""Golden rows for the row checks."""

from pyspark.sql import functions as F

from shopshift.functions import checks


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_missing(spark):
    assert apply(spark, checks.missing, [None, "", "[]", "{}", "x", " "]) == [
        "missing_required"] * 4 + [None, None]


def test_type_mismatch(spark):
    vals = ["12", "1.5", "abc", None, "true", "[1, 2]", '{"a": 1}']
    assert apply(spark, lambda c: checks.type_mismatch(c, "integer"), vals) == [
        None, "type_mismatch", "type_mismatch", None, "type_mismatch", "type_mismatch", "type_mismatch"]
    assert apply(spark, lambda c: checks.type_mismatch(c, "float"), vals[:3]) == [None, None, "type_mismatch"]
    assert apply(spark, lambda c: checks.type_mismatch(c, "boolean"), ["TRUE", "yes"]) == [None, "type_mismatch"]
    assert apply(spark, lambda c: checks.type_mismatch(c, "array"), ["[1, 2]", "{}"]) == [None, "type_mismatch"]
    assert apply(spark, lambda c: checks.type_mismatch(c, "object"), ['{"a": 1}', "[1]"]) == [None, "type_mismatch"]
    assert apply(spark, lambda c: checks.type_mismatch(c, "decimal"), ["abc"]) == [None]


def test_length_and_range(spark):
    assert apply(spark, lambda c: checks.too_long(c, 3), ["abc", "abcd", None]) == [None, "length_exceeded", None]
    got = apply(spark, lambda c: checks.out_of_range(c, 0, 1_000_000), ["-1", "5", "1000001", "abc", None, " 7 "])
    assert got == ["below_minimum", None, "above_maximum", "invalid_numeric", "invalid_numeric", None]


def test_invalid_url(spark):
    urls = ["https://shop.example.com/p/1?x=2", "ftp://10.0.0.1:21/f", "http://localhost", "", None,
            "www.example.com", "https://-bad-.com"]
    assert apply(spark, checks.invalid_url, urls) == [None, None, None, None, None, "invalid_url", "invalid_url"]


def test_record_findings(spark):
    # Made-up records: an empty one, one without ids, a whole one.
    df = spark.createDataFrame([(None, None, ""), (None, None, "x"), (1, None, "y")],
                               "id bigint, entity_id bigint, name string")
    errors, warnings = checks.record_findings(df.columns)
    got = [(list(r[0]), list(r[1])) for r in df.select(errors, warnings).collect()]
    assert got == [(["empty_record"], ["missing_id"]), ([], ["missing_id"]), ([], [])]
