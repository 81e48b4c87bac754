"""Purchase gaps: calendar days since the customer's previous purchase.

Each customer's rows (optionally within a product or organization) are
ordered by time, NULL times first.  A row's gap is the days from the
previous row's date to its own date: NULL for the first row and whenever
either time is NULL, 0 for another row on the same day.

Splitting hot customers
-----------------------
A plain ``lag`` window sorts all of a customer's rows in one task, and one
customer (a shared walk-in account, say) can hold a large share of all
rows.  Only the first row of a customer day can have a non-zero gap, so the
rows are ranked within customer *days* (one task per customer day), the
first rows (one per customer day, bounded by the days the customer was
active) get their gap from a ``lag`` over days, and every other row gets 0.
Which of several rows at the same first time takes the gap is arbitrary,
as it is for any order on equal times.

When only the keys, the time and the gap are wanted (:func:`gap_multiset`),
rows are not sorted at all: they are counted per key and exact time
(partial aggregation before the shuffle), the gaps are found on those
counts, and the rows are generated back from them.  A tie group larger than
``CHUNK`` rows is cut into chunks that are spread over tasks before being
expanded, so even one time holding a third of all rows is expanded in
parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_gaps(tx: DataFrame, within: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``tx`` with ``lag_diff``, the gap within ``track_id`` and ``within``.

    Output columns are the keys, ``tranx_date``, ``keep`` and ``lag_diff``.
    """
    keys = ["track_id", *within]
    cols = [*keys, "tranx_date", *keep]
    ts = F.col("tranx_date")
    timed = tx.where(ts.isNotNull()).select(*cols, F.to_date(ts).alias("_d"))
    in_day = Window.partitionBy(*keys, "_d").orderBy("tranx_date")
    ranked = timed.withColumn("_rn", F.row_number().over(in_day))
    firsts = ranked.where(F.col("_rn") == 1).withColumn(
        "lag_diff", F.datediff("_d", F.lag("_d").over(Window.partitionBy(*keys).orderBy("_d")))
    )
    rest = ranked.where(F.col("_rn") > 1).withColumn("lag_diff", F.lit(0))
    untimed = tx.where(ts.isNull()).select(*cols, F.lit(None).cast("int").alias("lag_diff"))
    out = [*cols, F.col("lag_diff").cast("int").alias("lag_diff")]
    return firsts.select(*out).unionByName(rest.select(*out)).unionByName(untimed.select(*out))


CHUNK = 100_000


def _expand(rows: DataFrame, cols: list[str], count: str) -> DataFrame:
    """``count`` copies of every row: small groups in place, large ones in chunks spread over tasks."""
    small = rows.where(F.col(count) <= CHUNK).select(*cols, F.explode(F.sequence(F.lit(1), F.col(count).cast("int"))).alias("_k"))
    big = rows.where(F.col(count) > CHUNK).select(
        *cols, F.col(count), F.explode(F.sequence(F.lit(0), ((F.col(count) - 1) / CHUNK).cast("int"))).alias("_chunk")
    )
    size = F.least(F.lit(CHUNK), F.col(count) - F.col("_chunk") * CHUNK).cast("int")
    spread = big.repartition(*[F.col(c) for c in cols if c != "lag_diff"], F.col("_chunk"))
    pieces = spread.select(*cols, F.explode(F.sequence(F.lit(1), size)).alias("_k"))
    return small.select(*cols).unionByName(pieces.select(*cols))


def gap_multiset(tx: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``(track_id, within..., tranx_date, lag_diff)`` for every row, without sorting rows.

    The same multiset as :func:`purchase_gaps` restricted to those columns.
    """
    keys = ["track_id", *within]
    ts = F.col("tranx_date")
    counts = tx.groupBy(*keys, "tranx_date").agg(F.count(F.lit(1)).alias("_c"))
    timed = counts.where(ts.isNotNull())
    # One row for each of a customer's days: its first time, which carries the gap.
    days = timed.groupBy(*keys, F.to_date(ts).alias("_d")).agg(F.min("tranx_date").alias("tranx_date"))
    gap = F.datediff("_d", F.lag("_d").over(Window.partitionBy(*keys).orderBy("_d"))).cast("int")
    firsts = days.withColumn("lag_diff", gap)
    cols = [*keys, "tranx_date", "lag_diff"]
    # All other rows have a gap of 0: one row less at each first time.
    less = days.select(*keys, "tranx_date", F.lit(-1).cast("long").alias("_c"))
    rest = timed.unionByName(less).groupBy(*keys, "tranx_date").agg(F.sum("_c").alias("_c")).where("_c > 0")
    zeros = rest.select(*keys, "tranx_date", F.lit(0).alias("lag_diff"), "_c")
    untimed = counts.where(ts.isNull()).select(*keys, "tranx_date", F.lit(None).cast("int").alias("lag_diff"), "_c")
    return firsts.select(*cols).unionByName(_expand(zeros.unionByName(untimed), cols, "_c")).select(*cols)


def window_gaps(tx: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The same gaps from one ``lag`` window over each customer's whole history.

    Simple and exact, but a customer's rows all sort in one task; kept as
    the plain definition that :func:`purchase_gaps` is tested against.
    """
    keys = ["track_id", *within]
    w = Window.partitionBy(*keys).orderBy(F.col("tranx_date").asc_nulls_first())
    return tx.select(*keys, "tranx_date", F.datediff("tranx_date", F.lag("tranx_date").over(w)).cast("int").alias("lag_diff"))
