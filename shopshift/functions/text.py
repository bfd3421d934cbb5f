"""Text column functions: trimming, handles, SKUs, HTML to text, title case.

All functions take and return ``Column``s and run JVM-side.  The only Python
step is HTML entity decoding, an Arrow-batched pandas UDF around the standard
library's ``html.unescape`` (the HTML5 entity table has thousands of names).
"""

from __future__ import annotations

import html
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.strip / str.split / re's \s see it (Unicode),
# written for java.util.regex.
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Line boundaries of Python's str.splitlines().
LINE_BREAK = r"\r\n|[\n\r\x{0b}\x{0c}\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use``
    names it; for costly values that a condition or a lambda would compute again."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strip(c: Column) -> Column:
    """Trim Unicode white space at both ends; null stays null."""
    # Most characters are visible ASCII, which the lookahead rules out faster than the long class does.
    return F.regexp_replace(c, f"^{WS}+|(?![!-~]){WS}+$", "")


def strip_or_empty(c: Column) -> Column:
    """Trim Unicode white space; null becomes ''."""
    return F.coalesce(strip(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the value is null or only white space."""
    return c.isNull() | (strip(c) == "")


def squeeze_ws(c: Column) -> Column:
    """Collapse runs of white space to one space and trim."""
    return strip(F.regexp_replace(c, f"{WS}+", " "))


def slugify(c: Column) -> Column:
    """URL handle: lower, trim, white space / '_' runs to '-', keep a-z0-9-,
    squeeze and trim '-'.  An empty result is null."""
    s = strip(F.lower(c))
    s = F.regexp_replace(s, f"(?:{WS}|_)+", "-")
    s = F.regexp_replace(s, "[^a-z0-9-]", "")
    s = F.regexp_replace(s, "-+", "-")
    s = F.regexp_replace(s, "^-+|-+$", "")
    return F.when(s != "", s)


def clean_sku(c: Column) -> Column:
    """SKU restricted to A-Z a-z 0-9 - _ (trimming and squeezing first do not
    change the result because spaces are removed too); null stays null."""
    return F.regexp_replace(c, "[^A-Za-z0-9_-]", "")


def capitalize(c: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def title_case(c: Column) -> Column:
    """Title case where every letter after a non-letter starts a word.

    Apostrophes, hyphens and digits start new words (``o'keefe`` gives
    ``O'Keefe``); Unicode letters count as letters.  Null stays null.
    """
    chars = F.split(c, "", -1)  # one element per character
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNull(), F.lit(None)).when(c == "", F.lit("")).otherwise(F.array_join(titled, ""))


def truncate_words(c: Column, max_len: int, suffix: str = "...") -> Column:
    """Cut text longer than ``max_len`` at the last space within
    ``max_len - len(suffix)`` characters and append ``suffix``."""
    keep = max_len - len(suffix)
    head = F.substring(c, 1, keep)
    cut = F.when(F.instr(head, " ") > 0, F.regexp_replace(head, " [^ ]*$", "")).otherwise(head)
    return F.when(F.char_length(c) > max_len, F.concat(cut, F.lit(suffix))).otherwise(c)


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML character references (named, decimal, hex)."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


_COMMENTS = r"(?s)<!--.*?-->"
_TAG = r"(?s)</?[A-Za-z!][^>]*>"


def _drop_elements(c: Column, names: list[str]) -> Column:
    alt = "|".join(names)
    return F.regexp_replace(c, rf"(?is)<({alt})\b[^>]*>.*?</\1\s*>", "")


def html_to_lines(c: Column) -> Column:
    """HTML to plain text lines.

    Script and style elements go with their content, all tags are removed,
    entities decoded; each line is trimmed, runs of two spaces split a line,
    blank pieces dropped and the rest joined by newlines.  Null stays null.
    """
    t = _drop_elements(F.regexp_replace(c, _COMMENTS, ""), ["script", "style"])
    t = html_unescape(F.regexp_replace(t, _TAG, ""))
    lines = F.split(t, LINE_BREAK, -1)
    pieces = F.flatten(F.transform(lines, lambda line: F.split(strip_or_empty(line), "  ", -1)))
    kept = F.filter(F.transform(pieces, lambda p: strip_or_empty(p)), lambda p: p != "")
    return F.when(c.isNotNull(), F.array_join(kept, "\n"))


def html_to_flat_text(c: Column, dropped: list[str] | None = None) -> Column:
    """HTML to one line of text.

    The ``dropped`` elements (by default script, style, head, title and meta)
    go with their content, all other tags are removed, entities decoded,
    white space squeezed to single spaces and trimmed.  Null stays null.
    """
    names = ["script", "style", "head", "title", "meta"] if dropped is None else dropped
    t = _drop_elements(F.regexp_replace(c, _COMMENTS, ""), names)
    t = html_unescape(F.regexp_replace(t, _TAG, ""))
    return squeeze_ws(t)


# Sales phrases removed from product descriptions, case-insensitively, each
# ending at a word boundary.
SALES_PHRASES = [
    r"buy now\b",
    r"shop now\b",
    r"add to cart\b",
    r"limited time offer\b",
    r"free shipping\b",
    r"\*\s*terms and conditions apply\b",
]


def remove_sales_phrases(c: Column) -> Column:
    pattern = "(?i)(?:" + "|".join(SALES_PHRASES) + ")"
    return squeeze_ws(F.regexp_replace(c, pattern, ""))


def to_boolean(c: Column) -> Column:
    """Free text flag: true/yes/1/y/on, or a number other than 0; else false."""
    v = F.lower(strip(c))
    num = F.when(v.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$"), v.try_cast("double"))
    return F.coalesce(v.isin("true", "yes", "1", "y", "on") | (num != 0), F.lit(False))


# Tags clean_html keeps: basic formatting.
ALLOWED_TAGS = ("p", "br", "b", "strong", "i", "em", "ul", "ol", "li", "h1", "h2", "h3", "h4")


def clean_html(c: Column) -> Column:
    """Keep the basic formatting tags and unwrap every other tag (its text
    stays); null or empty gives ''."""
    alt = "|".join(ALLOWED_TAGS)
    out = F.regexp_replace(c, rf"(?is)<(?!/?(?:{alt})\b)/?[A-Za-z!][^>]*>", "")
    return F.coalesce(F.when(c != "", out), F.lit(""))


def truncate(c: Column, max_len: int, suffix: str = "...") -> Column:
    """Cut text longer than ``max_len`` to ``max_len`` characters, the last
    ones being ``suffix``."""
    return F.when(F.char_length(c) > max_len,
                  F.concat(F.substring(c, 1, max_len - len(suffix)), F.lit(suffix))).otherwise(c)
