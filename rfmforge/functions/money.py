"""Exact arithmetic on money and means.

Amounts arrive as doubles.  Summing doubles depends on the order of the
rows, so sums are taken over decimals instead: each double is read through
its shortest decimal text (which is what ``try_cast`` to a decimal does) and
the decimal total is rounded half away from zero.  Means of integers or of
values already in hundredths use integer division, so no intermediate
rounding can move a result across a half-way point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide enough for 20 integer digits and the long fractional tails of
# quantities measured in kilograms.
EXACT = DecimalType(38, 18)


# Sums of this width hold 1e20, and sums of whole cents in a long 9e16.  Only smaller values are summed so, which
# leaves room for billions of the largest ones; larger values are summed as doubles, which no finite total overflows.
EXACT_LIMIT = 1e10
CENT_LIMIT = 1e7


def exact(col: Column | str) -> Column:
    """The value as an exact decimal; NULL for NULL, NaN and values from :data:`EXACT_LIMIT` on."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < EXACT_LIMIT, c.try_cast(EXACT))


def exact_parts(col: Column | str) -> tuple[Column, Column]:
    """Split a double into an exact sum-friendly pair: (whole cents as long, or else a decimal).

    Values with at most two decimals (all money) become whole cents, which sum
    as longs inside generated code; any other value takes the decimal path.
    Together the two sums are the exact decimal total.
    """
    c = F.col(col) if isinstance(col, str) else col
    cents = F.round(c * 100)
    fits = (F.abs(c) < CENT_LIMIT) & (cents / 100 == c)
    return F.when(fits, cents.cast("long")), F.when(~fits, exact(c))


def beyond_exact(col: Column | str) -> Column:
    """A finite double from :data:`EXACT_LIMIT` on, else NULL; such values are summed as doubles."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((F.abs(c) >= EXACT_LIMIT) & (F.abs(c) < F.lit(float("inf"))), c)


def plus_beyond(total: Column, beyond: Column) -> Column:
    """A double total and the sum of the values that it could not hold exactly."""
    return F.when(beyond.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + beyond)


def sum_doubles(col: Column | str) -> Column:
    """Aggregate: the sum of doubles, exact before its last rounding unless a value is beyond the exact range."""
    return plus_beyond(F.sum(exact(col)).cast("double"), F.sum(beyond_exact(col)))


def exact_total(cents_sum: Column, decimal_sum: Column) -> Column:
    """The exact decimal total of :func:`exact_parts` sums; NULL when both are NULL."""
    whole = (cents_sum.cast("decimal(38,0)") / 100).cast(EXACT)
    both = F.coalesce(whole, F.lit(0).cast(EXACT)) + F.coalesce(decimal_sum, F.lit(0).cast(EXACT))
    return F.when(cents_sum.isNotNull() | decimal_sum.isNotNull(), both.cast(EXACT))


def partial_sums(col: Column | str, name: str) -> list[Column]:
    """Aggregates ``<name>_c``, ``_d`` and ``_x``, whose own sums over groups are again such sums."""
    cents, dec = exact_parts(col)
    return [F.sum(v).alias(f"{name}{suffix}") for suffix, v in (("_c", cents), ("_d", dec), ("_x", beyond_exact(col)))]


def merged_sums(name: str) -> list[Column]:
    """Aggregates that add up :func:`partial_sums` of several groups."""
    return [F.sum(f"{name}{suffix}").alias(f"{name}{suffix}") for suffix in ("_c", "_d", "_x")]


def rounded_sum(name: str) -> Column:
    """Money total of :func:`partial_sums`, rounded half away from zero to cents; NULL if there was nothing to add."""
    total = round_to_double(exact_total(F.col(f"{name}_c"), F.col(f"{name}_d")))
    return F.round(plus_beyond(total, F.col(f"{name}_x")), 2)


def round_to_double(dec: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(dec, places).cast("double")


def hundredths(col: Column | str) -> Column:
    """A double that holds a value in hundredths, as an exact whole number of hundredths; NULL if a long cannot hold it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.try_cast(DecimalType(38, 2)) * 100).try_cast("long")


def mean_half_away(total_units: Column, count: Column, places: int = 2) -> Column:
    """``total_units / count`` rounded half away from zero to ``places`` decimals.

    ``total_units`` must be an exact whole number of ``10**-places`` units
    (for example a sum of cents, or a sum of integers times ``10**places``).
    The result is NULL when ``count`` is 0 or the total is NULL.
    """
    two_n = count.cast("long") * 2
    magnitude = F.abs(total_units).cast("long") * 2 + count.cast("long")
    # floor(magnitude / two_n) in whole numbers: subtract the remainder, then
    # divide an exact multiple, which a decimal division returns exactly.
    multiple = (magnitude - F.pmod(magnitude, two_n)).cast("decimal(38,0)")
    quotient = (multiple / two_n.cast("decimal(38,0)")).cast("long")
    rounded = F.signum(total_units).cast("long") * quotient
    return F.when(count > 0, rounded / F.lit(float(10**places)))


def integer_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of integer values rounded half away from zero, from their exact sum."""
    return mean_half_away(total.cast("long") * (10**places), count, places)
