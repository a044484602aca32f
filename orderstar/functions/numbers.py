"""Numeric expressions: money text, gross line revenue and the delivery flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.text import trim_ws

MONEY = "decimal(19,4)"
TOTAL = "decimal(38,4)"

# Plain decimal text: sign, digits with an optional fraction, optional exponent.
# Spark's decimal cast would also accept forms such as '12D', which are junk here.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def money_text(col: Column | str) -> Column:
    """Parse money or quantity text to ``decimal(19,4)``, rounded half up.

    Returns null for text that is not a plain decimal number: ``''``, ``x``,
    ``free``, ``NaN``, infinities and null.
    """
    t = trim_ws(F.col(col) if isinstance(col, str) else col)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(MONEY))


def fraction_or_zero(col: Column | str) -> Column:
    """Parse discount or tax text to a double; unusable text and null read as 0."""
    t = trim_ws(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")), F.lit(0.0))


def number_or_zero(col: Column | str) -> Column:
    """Parse money or quantity text; unusable text and null read as 0."""
    return F.coalesce(money_text(col), F.lit(0).cast(MONEY))


def decimal_or_zero(col: Column | str) -> Column:
    """A typed number as ``decimal(19,4)``; null reads as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast(MONEY), F.lit(0).cast(MONEY))


def line_revenue(price: Column | str, quantity: Column | str) -> Column:
    """Gross line revenue, ``price × quantity``: discount, tax and freight are ignored."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p * q


def delivered_flag(shipped: Column | str) -> Column:
    """1 when the order has a ship date, else 0; order status plays no part."""
    s = F.col(shipped) if isinstance(shipped, str) else shipped
    return s.isNotNull().cast("int")


def status_label(delivered: Column | str) -> Column:
    """``Delivered`` for flag 1, otherwise ``Not Delivered``."""
    d = F.col(delivered) if isinstance(delivered, str) else delivered
    return F.when(d == 1, F.lit("Delivered")).otherwise(F.lit("Not Delivered"))
