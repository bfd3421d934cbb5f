"""Vocabulary maps between the source and the target shop."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source order status -> target order status (unknown -> pending).
ORDER_STATUS = {
    "pending": "pending",
    "processing": "pending",
    "holded": "pending",
    "payment_review": "pending",
    "complete": "completed",
    "closed": "archived",
    "canceled": "cancelled",
}
ORDER_STATUS_DEFAULT = "pending"

# Source invoice state -> target invoice status (unknown -> draft).
INVOICE_STATE = {
    "pending": "draft",
    "paid": "posted",
    "canceled": "voided",
    "refunded": "refunded",
}
INVOICE_STATE_DEFAULT = "draft"

# Source payment method -> target payment provider (unknown -> manual).
PAYMENT_METHOD = {
    "checkmo": "manual",
    "banktransfer": "bank_transfer",
    "cashondelivery": "cash_on_delivery",
    "creditcard": "stripe",
    "stripe_payments": "stripe",
    "paypal_express": "paypal",
}
PAYMENT_METHOD_DEFAULT = "manual"


def lookup(c: Column, mapping: dict[str, str], default: str) -> Column:
    """Case-sensitive value lookup with a default for unknown and null."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(m[c], F.lit(default))


def order_status(c: Column) -> Column:
    return lookup(c, ORDER_STATUS, ORDER_STATUS_DEFAULT)


def invoice_status(c: Column) -> Column:
    return lookup(c, INVOICE_STATE, INVOICE_STATE_DEFAULT)


def payment_provider(c: Column) -> Column:
    return lookup(c, PAYMENT_METHOD, PAYMENT_METHOD_DEFAULT)


def currency_upper(c: Column) -> Column:
    """Upper-cased currency code, USD when null."""
    return F.coalesce(F.upper(c), F.lit("USD"))
