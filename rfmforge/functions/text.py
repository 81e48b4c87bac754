"""Strict readers for roles delivered as text.

Partner feeds send times and numbers as free text.  These readers accept
only the documented forms and give NULL for anything else, without failing
the job; they are plain column expressions, so they run inside Spark's
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A date, optionally followed by a space or 'T' and a time with optional
# fractional seconds.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def read_number(col: Column | str) -> Column:
    """Text read as a plain decimal number, as a double; NULL when it is not one."""
    text = F.trim(_as_col(col))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def read_time(col: Column | str) -> Column:
    """Text read as ``YYYY-MM-DD[( |T)HH:MM:SS[.fff]]``, as a zone-free timestamp.

    A date alone means midnight.  Impossible dates and every other form give
    NULL.
    """
    text = F.trim(_as_col(col))
    return F.when(text.rlike(TIME_PATTERN), F.replace(text, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or holds only white space."""
    c = _as_col(col)
    return c.isNull() | c.rlike(r"^\s*$")
