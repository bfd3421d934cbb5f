"""Row checks as columns.

Each check returns the name of the failed check, or null when the value
passes, so a row's findings are ``F.array_compact(F.array(check, ...))`` and
routing is a filter on that array.  All checks run JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopshift.functions.money import read_number
from shopshift.functions.text import strip

URL_SCHEMES = ("http", "https", "ftp", "ftps")

# Declared types a text value can be checked against; other names pass.
TEXT_TYPES = ("string", "integer", "float", "boolean", "array", "object")


def missing(c: Column, name: str = "missing_required") -> Column:
    """Null, empty text, or an empty array or object (as JSON text or as a
    value cast to text)."""
    t = c.cast("string")
    return F.when(c.isNull() | t.isin("", "[]", "{}"), F.lit(name))


def type_mismatch(text: Column, expected: str, name: str = "type_mismatch") -> Column:
    """A text value that does not read as ``expected``: integer (whole
    number), float (any number), boolean (true / false), array or object
    (JSON text); strings and unknown type names always pass; null passes."""
    v = strip(text)
    ok = {
        "string": F.lit(True),
        "integer": v.rlike(r"^[+-]?\d+$"),
        "float": read_number(v).isNotNull(),
        "boolean": F.lower(v).isin("true", "false"),
        "array": v.startswith("[") & F.from_json(v, "array<string>").isNotNull(),
        "object": v.startswith("{") & F.from_json(v, "map<string,string>").isNotNull(),
    }.get(expected, F.lit(True))
    return F.when(text.isNotNull() & ~ok, F.lit(name))


def too_long(c: Column, max_len: int, name: str = "length_exceeded") -> Column:
    return F.when(F.char_length(c) > max_len, F.lit(name))


def out_of_range(c: Column, low: float | None = None, high: float | None = None) -> Column:
    """'invalid_numeric' when the value does not read as a number (null
    included), 'below_minimum' / 'above_maximum' outside the bounds."""
    v = read_number(c.cast("string"))
    check = F.when(v.isNull(), F.lit("invalid_numeric"))
    if low is not None:
        check = check.when(v < low, F.lit("below_minimum"))
    if high is not None:
        check = check.when(v > high, F.lit("above_maximum"))
    return check


def invalid_url(c: Column, name: str = "invalid_url") -> Column:
    """A non-empty value that is not an http(s) or ftp(s) URL (a warning,
    not an error)."""
    part = lambda what: F.lower(F.try_parse_url(c, F.lit(what)))
    host = part("HOST")
    valid = part("PROTOCOL").isin(*URL_SCHEMES) & ((host == "localhost") | host.contains("."))
    return F.when(c.isNotNull() & (c != "") & ~F.coalesce(valid, F.lit(False)), F.lit(name))


def record_findings(columns: list[str], id_columns: tuple[str, ...] = ("id", "entity_id")) -> tuple[Column, Column]:
    """``(errors, warnings)`` of a whole record: an error when every field
    is empty, a warning when no id column holds a value."""
    present = [c for c in id_columns if c in columns]
    all_empty = F.lit(True)
    for c in columns:
        all_empty = all_empty & missing(F.col(c)).isNotNull()
    has_id = F.lit(False)
    for c in present:
        has_id = has_id | F.col(c).isNotNull()
    errors = F.array_compact(F.array(F.when(all_empty, F.lit("empty_record"))))
    warnings = F.array_compact(F.array(F.when(~has_id, F.lit("missing_id"))))
    return errors, warnings
