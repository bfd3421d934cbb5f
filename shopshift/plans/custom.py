"""Mapping and checking a source table by field rules that a user writes, without new code."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopshift.functions import checks, text
from shopshift.functions.mapping import Field, compile_spec, is_empty, resolve_transform
from shopshift.operators.quarantine import error, to_quarantine
from shopshift.session import run_folder
from shopshift.sources import sinks, tables


@dataclass(frozen=True)
class Rule:
    """Where one target field comes from, how it is changed, and what it must be.

    ``target`` and ``sources`` are paths whose dots lead into structs.  The first source that is neither
    null nor '' counts; paths that the table lacks are null.  ``transforms`` are names as in mapping specs.
    """
    target: str
    sources: tuple[str, ...]
    transforms: tuple[str, ...] = ()
    default: str | None = None
    required: bool = False
    max_length: int | None = None
    min: float | None = None
    max: float | None = None


CUSTOMER_RULES = (
    Rule("email", ("email",), ("strip", "lower"), required=True, max_length=40),
    Rule("first_name", ("firstname",), ("strip",), required=True),
    Rule("phone", ("telephone", "phone"), ("strip",)),
    Rule("metadata.customer_group", ("group_id",), min=1),
)


def source_text(schema: T.StructType, path: str) -> Column:
    """The value at ``path`` as text (arrays and structs as JSON), null where ``schema`` has no such path."""
    kind, value = schema, None
    for name in path.split("."):
        if not isinstance(kind, T.StructType) or name not in kind.names:
            return F.lit(None).cast("string")
        kind, value = kind[name].dataType, F.col(f"`{name}`") if value is None else value.getField(name)
    return F.to_json(value) if isinstance(kind, (T.StructType, T.ArrayType, T.MapType)) else value.cast("string")


def rule_value(schema: T.StructType, rule: Rule) -> Column:
    values = [source_text(schema, path) for path in rule.sources]
    value = F.coalesce(*[F.when(~is_empty(v), v) for v in values], values[0])
    for name in rule.transforms:
        # A missing value stays null here, so that the default can take its place.
        value = text.strip(value) if name == "strip" else resolve_transform(name)(value).cast("string")
    return value if rule.default is None else F.coalesce(value, F.lit(rule.default))


def rule_error(value: Column, rule: Rule) -> Column:
    """Name of the first check that ``value`` fails, or null; only a required value may not be null."""
    found = [F.when(value.isNull() | (value == ""), F.lit("missing_required"))] if rule.required else []
    if rule.max_length is not None:
        found.append(checks.too_long(value, rule.max_length))
    if rule.min is not None or rule.max is not None:
        found.append(F.when(value.isNotNull(), checks.out_of_range(value, rule.min, rule.max)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def custom_mapping(spark: SparkSession, base: str, rules: Sequence[Rule] = CUSTOMER_RULES, table: str = "shop_customers",
                   key: str = "id", out: str | None = None) -> DataFrame:
    """Map and check ``table`` by ``rules``: one row per key and rule with the value and the check it fails.

    Rows without errors are written as nested documents to ``out/documents``, the others with
    their source record to ``out/quarantine``.  Rows with equal keys are copies of each other.
    """
    targets = sorted(rule.target for rule in rules)
    if any(later == path or later.startswith(f"{path}.") for path in targets for later in targets[targets.index(path) + 1:]):
        raise ValueError("a target path is given twice or lies within another")
    out = out or run_folder(spark, "custom-mapping")
    source = tables.read_table(spark, base, table)
    values = source.select(F.col(key).alias("source_key"), *[rule_value(source.schema, r).alias(f"v{n}") for n, r in enumerate(rules)])
    failed = F.array(*[F.struct(F.lit(r.target).alias("target"), rule_error(F.col(f"v{n}"), r).alias("error")) for n, r in enumerate(rules)])
    mapped = sinks.write_parquet(values.dropDuplicates(["source_key"]).withColumn("findings", failed)
                                 .withColumn("failed", F.exists("findings", lambda f: f["error"].isNotNull())), f"{out}/values")

    spec = {f"v{n}": Field(rule.target) for n, rule in enumerate(rules)}
    sinks.write_parquet(mapped.filter("not failed").select(F.col("source_key").cast("string").alias("source_id"),
                                                           F.struct(*compile_spec(spec)).alias("document")), f"{out}/documents")
    errors = F.transform(F.filter("findings", lambda f: f["error"].isNotNull()), lambda f: error("validation", f["target"], f["error"]))
    held = source.join(mapped.filter("failed").select("source_key", errors.alias("_errors")), F.col(key).eqNullSafe(F.col("source_key")))
    sinks.write_parquet(to_quarantine(held.dropDuplicates([key]), table, F.col("_errors"), uuid.uuid4().hex, "map", source.columns),
                        f"{out}/quarantine")
    rows = F.array(*[F.struct(F.lit(r.target).alias("target"), F.col(f"v{n}").alias("value"),
                              F.get("findings", F.lit(n))["error"].alias("error")) for n, r in enumerate(rules)])
    return mapped.select(F.col("source_key").cast("string").alias("source_id"), F.inline(rows))


_STRIP = r"regexp_replace({}, '^[\s\x0b\x1c-\x1f\x{{85}}\x{{a0}}\x{{3000}}]+|[\s\x0b\x1c-\x1f\x{{85}}\x{{a0}}\x{{3000}}]+$', '', 'g')"
CUSTOM_MAPPING_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM shop_customers),
v AS (SELECT id, lower({_STRIP.format('email')}) AS email, {_STRIP.format('firstname')} AS first_name,
             {_STRIP.format("coalesce(nullif(telephone, ''), nullif(phone, ''), telephone)")} AS phone, group_id FROM c)
SELECT id::VARCHAR AS source_id, 'email' AS target, email AS value,
       CASE WHEN coalesce(email, '') = '' THEN 'missing_required' WHEN length(email) > 40 THEN 'length_exceeded' END AS error FROM v
UNION ALL SELECT id::VARCHAR, 'first_name', first_name, CASE WHEN coalesce(first_name, '') = '' THEN 'missing_required' END FROM v
UNION ALL SELECT id::VARCHAR, 'phone', phone, NULL FROM v
UNION ALL SELECT id::VARCHAR, 'metadata.customer_group', group_id::VARCHAR, CASE WHEN group_id < 1 THEN 'below_minimum' END FROM v
"""
