"""Quintile cut points of recency, frequency and spend.

For ``n`` non-null, non-NaN values of a measure, the cut for ``p`` in 0.2,
0.4, 0.6 and 0.8 is the value at 1-based rank ``ceil(p * n)`` in ascending
order, with no interpolation.  Cuts are global over the profile rows (or
per group of ``keys``, such as a period id), never per dimension value.

Exact cuts without gathering every value
----------------------------------------
Spark's ``percentile_disc`` merges every distinct value of a group in one
task, which for spend is about one value per customer.  The exact cuts are
found in two passes that stay bounded instead:

1. a Greenwald-Khanna summary (``percentile_approx``) brackets each cut
   between two values whose ranks are guaranteed to lie below and above it;
2. one aggregate counts the values under each bracket, and only the distinct
   values inside a bracket (a few per ten thousand customers) are ranked
   with a window partitioned by measure and cut.

Both passes read the same profile, and Spark reuses its shuffle, so the
transactions are scanned once.  A bracket that misses its cut (which the
summary's error bound rules out) stops the job instead of giving a wrong
answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MEASURES = ("recency", "frequency", "monetary_value")
# The four quintile cuts as fifths: p = FIFTHS[i] / 5.
FIFTHS = (1, 2, 3, 4)
CUT_COLUMNS = ("q20", "q40", "q60", "q80")
# Score prefixes of the three measures in the wide cut table.
PREFIX = {"recency": "r", "frequency": "f", "monetary_value": "m"}


def measure_values(profile: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keys..., measure, x)`` of the measures, without NULL or NaN."""
    pairs = ", ".join(f"named_struct('measure', '{m}', 'x', CAST({m} AS DOUBLE))" for m in MEASURES)
    v = profile.select(*keys, F.expr(f"explode(array({pairs}))").alias("_v")).select(*keys, "_v.measure", "_v.x")
    return v.where("x IS NOT NULL AND NOT isnan(x)")


def _rank(fifths: int, n: str) -> str:
    # ceil(fifths / 5 * n) in whole numbers, free of floating-point error.
    return f"CAST(({fifths} * {n} + 4) DIV 5 AS BIGINT)"


def _skeleton(profile: DataFrame, keys: Sequence[str], skeleton: DataFrame | None) -> DataFrame:
    spark: SparkSession = profile.sparkSession
    rows = ", ".join(f"('{m}', {i})" for i, m in enumerate(MEASURES))
    measures = spark.sql(f"SELECT * FROM VALUES {rows} AS t(measure, _order)")
    if not keys:
        return measures
    base = skeleton.select(*keys).distinct() if skeleton is not None else profile.select(*keys).distinct()
    return base.crossJoin(F.broadcast(measures))


def _finish(cuts: DataFrame, profile: DataFrame, keys: Sequence[str], skeleton: DataFrame | None) -> DataFrame:
    frame = _skeleton(profile, keys, skeleton)
    out = frame.join(cuts, [*keys, "measure"], "left")
    return out.select(*keys, "measure", *[F.col(c).cast("double").alias(c) for c in CUT_COLUMNS])


def quintile_cutpoints(
    profile: DataFrame,
    keys: Sequence[str] = (),
    accuracy: int = 10000,
    skeleton: DataFrame | None = None,
) -> DataFrame:
    """Exact cut points: one row per ``keys`` and measure with ``q20`` .. ``q80``.

    All cuts are NULL when a measure has no values.  ``skeleton`` lists the
    ``keys`` that must appear even without profiles (for example every
    period); by default the keys present in ``profile`` are used.
    """
    keys = tuple(keys)
    gk = [*keys, "measure"]
    vals = measure_values(profile, keys)
    margin = 4.0 / accuracy
    probs: list[float] = []
    for f in FIFTHS:
        p = f / 5
        probs += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = vals.groupBy(*gk).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("x", probs, accuracy).alias("_b"))
    items = ", ".join(
        f"named_struct('_i', {i}, '_k', {_rank(f, '_n')}, '_lo', _b[{2 * i}], '_hi', _b[{2 * i + 1}])"
        for i, f in enumerate(FIFTHS)
    )
    brackets = stats.select(*gk, F.expr(f"explode(array({items}))").alias("_c")).select(*gk, "_c.*")
    # Bounded: four rows per key and measure (twelve without keys).
    joined = vals.join(F.broadcast(brackets) if not keys else brackets, gk).where("x <= _hi")
    # Values under a bracket collapse into one NULL-keyed count per cut; only
    # the distinct values inside a bracket survive as their own rows.
    counted = joined.groupBy(*gk, "_i", "_k", F.expr("CASE WHEN x >= _lo THEN x END").alias("_x")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*gk, "_i").orderBy(F.col("_x").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.withColumn("_cum", F.sum("_c").over(w))
    hit = ranked.groupBy(*gk, "_i").agg(F.expr("min(CASE WHEN _cum >= _k THEN struct(_cum, _x) END) AS _hit"))
    cut = "CASE WHEN _hit._x IS NOT NULL THEN _hit._x ELSE CAST(raise_error('quantile bracket missed its cut') AS DOUBLE) END"
    wide = hit.groupBy(*gk).agg(
        *[F.expr(f"max(CASE WHEN _i = {i} THEN {cut} END) AS {CUT_COLUMNS[i]}") for i in range(len(FIFTHS))]
    )
    return _finish(wide, profile, keys, skeleton)


def approx_quintile_cutpoints(
    profile: DataFrame,
    keys: Sequence[str] = (),
    relative_error: float = 0.001,
    skeleton: DataFrame | None = None,
) -> DataFrame:
    """Approximate cut points from one Greenwald-Khanna summary per measure.

    Every cut is a value of the measure whose rank is within
    ``relative_error * n`` of the exact rank.  One pass, with memory bounded
    by ``1 / relative_error`` per group, whatever the number of customers.
    """
    keys = tuple(keys)
    accuracy = max(1, int(round(1.0 / relative_error)))
    vals = measure_values(profile, keys)
    stats = vals.groupBy(*keys, "measure").agg(
        F.percentile_approx("x", [f / 5 for f in FIFTHS], accuracy).alias("_q")
    )
    wide = stats.select(*keys, "measure", *[F.col("_q")[i].alias(c) for i, c in enumerate(CUT_COLUMNS)])
    return _finish(wide, profile, keys, skeleton)


def wide_cuts(cuts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` with the twelve cuts as ``r20`` .. ``m80``."""
    keys = tuple(keys)
    aggs = [
        F.expr(f"max(CASE WHEN measure = '{m}' THEN {c} END) AS {PREFIX[m]}{c[1:]}")
        for m in MEASURES
        for c in CUT_COLUMNS
    ]
    if keys:
        return cuts.groupBy(*keys).agg(*aggs)
    return cuts.agg(*aggs)
