"""Id cleaning: ids exported as text, such as ``27.0``, `` 27 `` or ``00501``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.text import trim_ws

# Plain decimal text without exponent; captures the sign and the integer digits
# after leading zeros.
PLAIN_NUMBER = r"^(?:\+|(-))?0*([0-9]*)(?:\.[0-9]*)?$"

# A number with an exponent: sign, integer digits, fraction digits, exponent.
EXPONENT_NUMBER = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)$"


def clean_id(col: Column | str) -> Column:
    """Clean an id written as text.

    Whitespace is trimmed. Text that is a decimal number becomes its integer
    part, truncated toward zero, as plain digits without leading zeros
    (``12.9`` → ``12``, ``-0.5`` → ``0``, ``1e3`` → ``1000``); the digits are
    handled as text, so ids of any length stay exact. Other text stays trimmed
    (``12D``, ``inf``). Null gives ``''``. An exponent of ten million or more
    fails the job with the id in the message, unless the number is zero.
    """
    raw = F.col(col) if isinstance(col, str) else col
    t = trim_ws(raw)
    has_digit = t.rlike(r"^[+-]?\.?[0-9]")
    written_out = (F.when(t.rlike(r"^[+-]?[0-9]*\.?[0-9]*$"), t)
                   .when(t.rlike(r"^[+-]?[0.]+[eE]"), F.lit("0"))
                   .otherwise(_without_exponent(t)))
    digits = F.regexp_replace(F.regexp_replace(written_out, PLAIN_NUMBER, "$1$2"), "^-?$", "0")
    is_number = has_digit & t.rlike(r"^[+-]?[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?$")
    return F.when(raw.isNull(), F.lit("")).when(is_number, digits).otherwise(t)


def _without_exponent(t: Column) -> Column:
    """Sign and integer digits of ``m.f e x``: the point moves ``x`` places over the digits and as many zeros."""
    whole = F.regexp_extract(t, EXPONENT_NUMBER, 2)
    exponent = F.regexp_extract(t, EXPONENT_NUMBER, 4).try_cast("int")
    places = (F.when(t.rlike("[eE]-"), F.coalesce(exponent, F.lit(-2**31)))
              .when(t.rlike("[eE][+]?0*[0-9]{1,7}$"), exponent)
              .otherwise(F.raise_error(F.concat(F.lit("id too long to write out: "), t)).cast("int")))
    digits = F.concat(whole, F.regexp_extract(t, EXPONENT_NUMBER, 3), F.repeat(F.lit("0"), places))
    return F.concat(F.regexp_extract(t, EXPONENT_NUMBER, 1), F.substring(digits, F.lit(1), F.length(whole) + places))


def id_order(col: Column | str) -> list[Column]:
    """Sort columns for id text: integers of any length in numeric order, then other text, then null."""
    c = F.col(col) if isinstance(col, str) else col
    whole = c.rlike(r"^-?[0-9]+$")
    negative = c.startswith("-")
    digits = F.regexp_replace(c, "^-?0*", "")
    size = F.length(digits)
    return [F.when(whole, F.when(negative, -size).otherwise(size)).asc_nulls_last(),
            F.when(whole & ~negative, digits).asc(), F.when(whole & negative, digits).desc(), c.asc_nulls_last()]


def id_text(col: Column | str) -> Column:
    """An integer id as decimal text (``7`` → ``'7'``); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
