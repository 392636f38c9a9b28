"""Column expressions shared by the detectors and the profile.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK = "click"
DISPLAY = "display"


def is_click(event_type: str | Column = "event_type") -> Column:
    """True only for the exact text ``click``; null and any other text are false.

    The live detectors count every non-click as a display, so the complement of
    this flag is their display count.
    """
    return _col(event_type).eqNullSafe(F.lit(CLICK))


def is_display(event_type: str | Column = "event_type") -> Column:
    """True only for the exact text ``display`` (the offline profile's display)."""
    return _col(event_type).eqNullSafe(F.lit(DISPLAY))


def single_precision_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded to single precision and widened to double; 0.0 if den <= 0.

    The live detectors divide in 32-bit floats, so 4 / 20 is 0.20000000298023224
    and a CTR of exactly 20 % passes a ``> 0.2`` test. Spark divides floats as
    doubles; rounding that quotient to float gives the correctly rounded float
    quotient, because a double carries more than twice a float's precision.
    """
    n, d = _col(num), _col(den)
    q = (n.cast("float") / d.cast("float")).cast("float").cast("double")
    return F.when(d > 0, q).otherwise(F.lit(0.0))


def plain_ratio(num: str | Column, den: str | Column) -> Column:
    """Double-precision ``num / den``; null when den is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def shortest_double_text(x: str | Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    Always has a fractional part (``0.0``); magnitudes below 1e-3 or from 1e7 up
    use scientific form (``2.0E-4``). This is Spark's own double-to-string cast.
    """
    return _col(x).cast("string")


def utc_hour_bucket(epoch_sec: str | Column) -> Column:
    """``YYYY-MM-DD--HH`` of an epoch second in UTC, whatever the session time zone."""
    s = _col(epoch_sec)
    day = F.date_from_unix_date(F.floor(s / 86400).cast("int"))
    hour = F.floor(F.pmod(s, F.lit(86400)) / 3600).cast("int")
    return F.concat(day.cast("string"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def utc_date(epoch_sec: str | Column) -> Column:
    """UTC calendar date of an epoch second, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_sec) / 86400).cast("int"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
