"""Money and quantity column functions.

Amounts stay exact decimals end to end: no double arithmetic touches money.
Orders round half-up, invoices and reconciliation round half-even, as each
entity of the source shop does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopshift.functions.text import WS

MONEY = "decimal(18,2)"
WIDE = "decimal(38,10)"


def half_up(c: Column) -> Column:
    """Round to 0.01, ties away from zero."""
    return F.round(c.cast(WIDE), 2).cast(MONEY)


def half_even(c: Column) -> Column:
    """Round to 0.01, ties to even."""
    return F.bround(c.cast(WIDE), 2).cast(MONEY)


def or_zero(c: Column) -> Column:
    """Null as 0.00."""
    return F.coalesce(c.cast(MONEY), F.lit(0).cast(MONEY))


# A decimal number between white space; casts alone would also read "2d" and "0x1p3".
NUMBER_PATTERN = rf"^{WS}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){WS}*$"


def read_number(c: Column) -> Column:
    """Free text number after trimming, as double; null when unreadable."""
    return F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast("double")


def quantity(c: Column) -> Column:
    """Quantity text read as a number, truncated toward zero; 0 when
    unreadable or null (``' 2 '``, ``'2.0000'`` give 2, ``'1.5000'`` gives 1)."""
    return F.coalesce(read_number(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def price_to_minor_units(price: Column, currency_code: Column) -> Column:
    """Price in minor units: for 'usd' the exact price times 100 truncated
    toward zero (19.99 gives 1999); for other currencies the price truncated;
    0 for a null price."""
    exact = price.cast("decimal(38,4)")
    cents = F.when(currency_code == "usd", exact * 100).otherwise(exact)
    return F.coalesce(cents.try_cast("bigint"), F.lit(0).cast("bigint"))


def within_cent(a: Column, b: Column) -> Column:
    """|a - b| <= 0.01; null when either side is null."""
    return F.abs(a.cast(MONEY) - b.cast(MONEY)) <= F.lit(0.01).cast(MONEY)
