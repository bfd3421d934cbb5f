"""Declarative field mapping compiled to Spark columns.

A mapping spec says, per target field, where the value comes from and how it
is transformed; ``compile_spec`` turns the whole spec into the column list of
one ``select``, so a mapping is a single projection that Spark fuses with the
scan and the rest of the plan (no per-row Python).

* ``source``: a dotted path (``region.region_code``), or several paths of
  which the first non-empty value wins; default: the spec key.
* ``target``: a dotted path, where ``name[i]`` addresses element ``i`` of an
  array of structs (``variants[0].prices[0].amount``); several targets split
  an array source over them (a scalar goes to the first, '' to the others);
  ``None`` leaves the field unmapped.
* ``transform``: a registered transform name, optionally with literal
  arguments (``truncate(100)``).  Unknown names fail when the spec is
  compiled, not row by row.
* ``default``: used when the value is null; an explicit '' is kept.

Targets sharing a prefix become one nested struct; array elements that a
spec leaves out are filled with structs of nulls.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopshift.functions import contact, enums, text
from shopshift.functions.money import read_number


@dataclass(frozen=True)
class Field:
    target: str | tuple[str, ...] | None
    source: str | tuple[str, ...] | None = None
    transform: str | None = None
    default: Any = None


Spec = dict[str, Field]


def _to_integer(c: Column, default: int | None = None) -> Column:
    v = text.strip(c.cast("string")).try_cast("bigint")
    return v if default is None else F.coalesce(v, F.lit(default).cast("bigint"))


def _to_float(c: Column, default: float | None = None) -> Column:
    v = read_number(c.cast("string"))
    return v if default is None else F.coalesce(v, F.lit(default).cast("double"))


def _street_lines(c: Column) -> Column:
    lines = F.flatten(F.transform(F.array_compact(F.coalesce(c, F.array().cast("array<string>"))),
                                  lambda line: F.split(line, "\n", -1)))
    return F.transform(lines, lambda line: text.strip_or_empty(line))


# Transform name -> function of the column (and literal arguments).
TRANSFORMS: dict[str, Callable[..., Column]] = {
    "strip": text.strip_or_empty,
    "lower": F.lower,
    "upper": F.upper,
    "title": text.title_case,
    "capitalize": text.capitalize,
    "slugify": text.slugify,
    "clean_sku": text.clean_sku,
    "html_to_text": text.html_to_lines,
    "html_to_text_flat": text.html_to_flat_text,
    "clean_html": text.clean_html,
    "clean_description": lambda c: text.remove_sales_phrases(text.html_to_flat_text(c)),
    "truncate": text.truncate,
    "truncate_words": text.truncate_words,
    "to_boolean": text.to_boolean,
    "invert_boolean": lambda c: ~F.coalesce(c.cast("boolean"), F.lit(False)),
    "to_integer": _to_integer,
    "to_float": _to_float,
    "clean_email": contact.clean_email,
    "clean_phone": contact.clean_phone,
    "split_street": _street_lines,
    "map_country_code": F.lower,
    "map_order_status": enums.order_status,
    "map_invoice_state": enums.invoice_status,
    "map_payment_method": enums.payment_provider,
    "map_status": lambda c: F.when(c == 1, F.lit("published")).otherwise(F.lit("draft")),
}


def register_transform(name: str, fn: Callable[..., Column]) -> None:
    """Add a named transform; ``fn`` takes the column (then the literal
    arguments) and returns a column.  A pandas UDF can be registered too."""
    TRANSFORMS[name] = fn


_CALL = re.compile(r"^\s*(\w+)\s*(?:\((.*)\))?\s*$")


def resolve_transform(expr: str) -> Callable[[Column], Column]:
    """``name`` or ``name(arg, ...)`` with literal arguments -> column function."""
    m = _CALL.match(expr)
    if not m or m.group(1) not in TRANSFORMS:
        raise KeyError(f"unknown transform: {expr!r}")
    fn = TRANSFORMS[m.group(1)]
    args = ast.literal_eval(f"({m.group(2)},)") if m.group(2) else ()
    return lambda c: fn(c, *args)


def is_empty(c: Column) -> Column:
    """Null, '' or an empty array (for string and array columns)."""
    return c.isNull() | (c.cast("string") == "") | (c.cast("string") == "[]")


def first_non_empty(paths: list[str]) -> Column:
    """The value of the first path that is neither null nor empty."""
    cols = [F.col(p) for p in paths]
    if len(cols) == 1:
        return cols[0]
    return F.coalesce(*[F.when(~is_empty(c), c) for c in cols])


def if_empty(value: Column, fallback: Column) -> Column:
    """``fallback`` where ``value`` is null or empty."""
    return F.when(is_empty(value), fallback).otherwise(value)


def negate(c: Column) -> Column:
    """Boolean negation; null counts as false, so it gives true."""
    return ~F.coalesce(c, F.lit(False))


def if_rule(condition: Column, then: Column, otherwise: Column) -> Column:
    return F.when(condition, then).otherwise(otherwise)


def field_values(name: str, field: Field, df: DataFrame | None = None) -> list[tuple[str, Column]]:
    """``(target path, column)`` pairs of one field.  Splitting over several
    targets needs ``df`` to tell an array source from a scalar one."""
    if field.target is None:
        return []
    source = field.source if field.source is not None else name
    value = first_non_empty([source] if isinstance(source, str) else list(source))
    if field.transform:
        value = resolve_transform(field.transform)(value)
    if field.default is not None:
        value = F.coalesce(value, F.lit(field.default))
    if isinstance(field.target, str):
        return [(field.target, value)]
    if df is None:
        raise ValueError(f"field {name!r} splits over several targets; compile it with the DataFrame")
    targets = list(field.target)
    if isinstance(df.select(value).schema.fields[0].dataType, T.ArrayType):
        parts = [F.coalesce(F.get(value, i).cast("string"), F.lit("")) for i in range(len(targets))]
    else:
        parts = [F.coalesce(value.cast("string"), F.lit(""))] + [F.lit("")] * (len(targets) - 1)
    return list(zip(targets, parts))


_SEGMENT = re.compile(r"^(\w+)(?:\[(\d+)\])?$")


def _insert(tree: dict, segments: list[str], value: Column, path: str) -> None:
    m = _SEGMENT.match(segments[0])
    if not m:
        raise ValueError(f"bad target path: {path!r}")
    name, index = m.group(1), m.group(2)
    last = len(segments) == 1
    if index is None:
        if last:
            tree[name] = value
        else:
            _insert(tree.setdefault(name, {}), segments[1:], value, path)
        return
    slots = tree.setdefault(name, {"[]": {}})["[]"]
    i = int(index)
    if last:
        slots[i] = value
    else:
        _insert(slots.setdefault(i, {}), segments[1:], value, path)


def _build(name: str, node: Any) -> Column:
    if isinstance(node, Column):
        return node.alias(name)
    if "[]" in node:
        slots = node["[]"]
        if all(isinstance(v, Column) for v in slots.values()):
            elems = [slots.get(i, F.lit(None)) for i in range(max(slots) + 1)]
            return F.array(*elems).alias(name)
        keys = sorted({k for v in slots.values() for k in v})
        elems = []
        for i in range(max(slots) + 1):
            sub = slots.get(i, {})
            elems.append(F.struct(*[_build(k, sub[k]) if k in sub else F.lit(None).alias(k) for k in keys]))
        return F.array(*elems).alias(name)
    return F.struct(*[_build(k, v) for k, v in node.items()]).alias(name)


def compile_spec(spec: Spec, df: DataFrame | None = None) -> list[Column]:
    """The column list of the projection a spec describes over ``df``."""
    tree: dict = {}
    for name, field in spec.items():
        for path, value in field_values(name, field, df):
            _insert(tree, path.split("."), value, path)
    return [_build(k, v) for k, v in tree.items()]


def map_fields(df: DataFrame, spec: Spec, keep: list[str] | None = None) -> DataFrame:
    """Apply a mapping spec as one projection, keeping the ``keep`` columns."""
    return df.select(*(keep or []), *compile_spec(spec, df))
