"""Date expressions: lenient parsing of exported date text and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.text import trim_ws

ISO_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_date_lenient(col: Column | str) -> Column:
    """Parse exported date text: ISO first, then day first.

    Accepted, after trimming: ``yyyy-MM-dd`` optionally followed by
    `` HH:mm:ss``, and ``d/M/yyyy`` at midnight (``05/03/2024`` is 5 March).
    Impossible dates (``31/02/2024``, ``2024-13-01``) and any other text give
    null, never an error. The result is the time as written, whatever the
    session's time zone.
    """
    t = trim_ws(F.col(col) if isinstance(col, str) else col)
    iso = F.when(t.rlike(ISO_TEXT), t).when(t.rlike(DAY_FIRST), F.regexp_replace(t, DAY_FIRST, "$3-$2-$1"))
    return iso.try_cast("timestamp_ntz")


def parse_date_strict(col: Column | str) -> Column:
    """Parse date text that must be valid: null stays null, bad text fails the job.

    A plain cast under ANSI mode, for inputs that were already validated.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")


def month_period(col: Column | str) -> Column:
    """Calendar month written ``yyyy-MM``."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def order_year(col: Column | str) -> Column:
    """Calendar year as an int; null stays null."""
    return F.year(F.col(col) if isinstance(col, str) else col).cast("int")


def day_diff(later: Column | str, earlier: Column | str) -> Column:
    """Calendar days between the days of two timestamps."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(a), F.to_date(b)).cast("int")
