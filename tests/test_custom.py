"""Field rules: worked-out values and errors, and what is written for good and failed rows."""

import pytest

from shopshift.plans.custom import Rule, custom_mapping

RULES = (Rule("name", ("name",), ("strip", "truncate(8)"), required=True), Rule("size.width", ("box.width", "width"), min=2, max=9),
         Rule("size.note", ("nowhere", "note"), default="none", max_length=4))


@pytest.fixture()
def made(spark, tmp_path):
    rows = [(1, " lamp ", ("3",), None), (1, " lamp ", ("3",), None), (2, "a long name", ("2d",), "plenty"), (3, None, ("10",), ""), (4, " ", ("",), "ok")]
    spark.createDataFrame(rows, "id long, name string, box struct<width:string>, note string").write.parquet(str(tmp_path / "things.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]])
def test_rules(spark, made, tmp_path, rules):
    out = str(tmp_path / "out")
    found = {(r.source_id, r.target): (r.value, r.error) for r in custom_mapping(spark, made, rules, "things", "id", out).collect()}
    assert found == {
        ("1", "name"): ("lamp", None), ("1", "size.width"): ("3", None), ("1", "size.note"): ("none", None),
        ("2", "name"): ("a lon...", None), ("2", "size.width"): ("2d", "invalid_numeric"), ("2", "size.note"): ("plenty", "length_exceeded"),
        ("3", "name"): (None, "missing_required"), ("3", "size.width"): ("10", "above_maximum"), ("3", "size.note"): ("none", None),
        ("4", "name"): ("", "missing_required"), ("4", "size.width"): ("", "invalid_numeric"), ("4", "size.note"): ("ok", None)}
    documents = spark.read.parquet(f"{out}/documents").select("source_id", "document.name", "document.size.width", "document.size.note").collect()
    assert [tuple(r) for r in documents] == [("1", "lamp", "3", "none")]
    held = spark.read.parquet(f"{out}/quarantine").selectExpr("get_json_object(source_data, '$.id') as id", "errors.field as fields").collect()
    assert {r.id: set(r.fields) for r in held} == {"2": {"size.width", "size.note"}, "3": {"name", "size.width"}, "4": {"name", "size.width"}}


def test_paths_within_each_other_are_refused(spark, made):
    with pytest.raises(ValueError):
        custom_mapping(spark, made, (Rule("a", ("name",)), Rule("a.b", ("name",))), "things")
