"""Customer profiles: one row per customer (and optional dimensions) in a period.

Measures, over the rows of the group that fall inside the period:

* ``frequency``: rows with a non-null id (the NULL id forms one group with 0);
* ``monetary_value``: exact sum of amounts, rounded half away from zero to
  cents; NULL when every amount is NULL;
* ``min_tranx_date`` / ``max_tranx_date`` and ``recency``, the days from the
  last purchase to the period's end date;
* ``total_orders``: exact sum of quantities (when ``orders`` is mapped);
* ``total_latency``: the sum of the purchase gaps of those rows, where a
  row's gap is the calendar days since the previous row of the customer's
  whole history (see :mod:`rfmforge.operators.gaps`).

How the gaps are summed without sorting every row
-------------------------------------------------
When the gap sequence runs within the profile's own grain, the gaps of the
in-period rows telescope: their sum is the days from the last row before the
period (or, without one, from the first row in it) to the last row in it.
That needs only conditional aggregates, so the profile is a single partial +
final hash aggregate: one shuffle of pre-aggregated rows, and a customer
holding a third of all rows costs nothing extra.

When a dimension only breaks ties between rows at the same time (country
and customer type, whose gaps run per customer), only the first row of each
customer day can carry a non-zero gap.  Rows are reduced to one per customer,
day and dimension value in the same scan, which bounds even the largest customer by its
active days, and a window over those rows finds each day's gap.  With product
or organization besides, that would shuffle nearly every row twice.  There the
rows are shuffled once, narrow, by customer, product and organization, and
only those of very frequent customers go the other way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmforge.functions.money import EXACT, beyond_exact, exact_parts, exact_total, plus_beyond, round_to_double
from rfmforge.operators.period import Period

# Dimensions whose gap sequence runs within the dimension value.
GAP_DIMENSIONS = ("product", "organization")

# Customers with more than one in so many rows have them spread over tasks before they are put in order.
FREQUENT = 1000

PROFILE_MEASURES = (
    "frequency",
    "min_tranx_date",
    "max_tranx_date",
    "recency",
    "monetary_value",
    "total_orders",
    "start_date",
    "end_date",
    "total_latency",
)


def _null(dtype: str | T.DataType) -> Column:
    return F.lit(None).cast(dtype)


def _latency_telescoped(rows_in: Column, min_in: Column, max_in: Column, previous: Column) -> Column:
    return (
        F.when(previous.isNotNull(), F.datediff(max_in, previous))
        .when(rows_in >= 2, F.datediff(max_in, min_in))
        .cast("long")
    )


def with_totals(agg: DataFrame) -> DataFrame:
    """``_amount`` (two decimals) and ``_orders`` as doubles, from their cent, decimal and oversized partial sums."""
    return agg.withColumns(
        {
            "_amount": F.round(plus_beyond(round_to_double(exact_total(F.col("_amt_c"), F.col("_amt_d"))), F.col("_amt_x")), 2),
            "_orders": plus_beyond(exact_total(F.col("_ord_c"), F.col("_ord_d")).cast("double"), F.col("_ord_x")),
        }
    )


def _finish(agg: DataFrame, keys: Sequence[str], start: Column, end: Column, has_orders: bool, latency: Column) -> DataFrame:
    cols = [F.col(k) for k in keys]
    cols += [
        F.col("_frequency").alias("frequency"),
        F.col("_min_in").alias("min_tranx_date"),
        F.col("_max_in").alias("max_tranx_date"),
        F.datediff(end, F.col("_max_in")).alias("recency"),
        F.col("_amount").alias("monetary_value"),
    ]
    if has_orders:
        cols.append(F.col("_orders").alias("total_orders"))
    cols += [start.alias("start_date"), end.alias("end_date"), latency.alias("total_latency")]
    return agg.where(F.col("_rows_in") > 0).select(*cols)


def finished_profiles(state: DataFrame, keys: Sequence[str], start: Column, end: Column) -> DataFrame:
    """Profiles from one row of merged counts, sums and times for each of ``keys``."""
    latency = _latency_telescoped(F.col("_rows_in"), F.col("_min_in"), F.col("_max_in"), F.col("_last_before"))
    return _finish(with_totals(state), keys, start, end, True, latency)


def _apart_if_frequent(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those dealt out by ``keys``, and as they are those of customers with very many.

    The first part needs no further shuffle to be grouped by ``keys`` and any
    other columns.  Which customers are frequent is estimated in one pass; a
    wrong guess changes no result, only where the rows are worked on.
    """
    top = F.expr(f"approx_top_k(track_id, {FREQUENT}, {10 * FREQUENT})")
    seen = rows.agg(F.count("track_id").alias("n"), top.alias("top")).select("n", F.explode("top").alias("t"))
    frequent = seen.where(F.col("t.count") * FREQUENT > F.col("n")).select(F.col("t.item").alias("track_id"), F.lit(True).alias("_frequent"))
    marked = rows.join(F.broadcast(frequent), "track_id", "left").withColumn("_frequent", F.col("_frequent").isNotNull() | F.col("track_id").isNull())
    return marked.where("not _frequent").select(*rows.columns).repartition(*keys), marked.where("_frequent").select(*rows.columns)


def customer_profile(
    tx: DataFrame,
    period: Period,
    dims: Sequence[str] = (),
    gap_dims: Sequence[str] | None = None,
) -> DataFrame:
    """Profiles of canonical transactions for one period.

    ``dims`` are extra grouping keys after ``track_id``.  ``gap_dims`` are the
    dimensions the gap sequence runs within (default: those of ``dims`` among
    product and organization); the rest of ``dims`` order rows with equal
    times, NULL first.  Rows after the period's end are dropped before
    anything else, since they cannot change an earlier gap.
    """
    dims = tuple(dims)
    gap_dims = tuple(d for d in dims if d in GAP_DIMENSIONS) if gap_dims is None else tuple(gap_dims)
    ties = tuple(d for d in dims if d not in gap_dims)
    grain = ("track_id",) + dims
    gap_keys = ("track_id",) + gap_dims
    has_orders = "orders" in tx.columns
    ts = F.col("tranx_date")
    base = tx.where(period.upper(ts))
    inside = ts >= period.start_ts()

    amt_c, amt_d = exact_parts("amount")
    ord_c, ord_d = exact_parts("orders") if has_orders else (_null("long"), _null(EXACT))
    parts = {
        "_n": inside.cast("long"),
        "_id": F.when(inside, F.col("track_id")),
        "_amt_c": F.when(inside, amt_c),
        "_amt_d": F.when(inside, amt_d),
        "_amt_x": F.when(inside, beyond_exact("amount")),
        "_ts_in": F.when(inside, ts),
        "_ord_c": F.when(inside, ord_c),
        "_ord_d": F.when(inside, ord_d),
        "_ord_x": F.when(inside, beyond_exact("orders")) if has_orders else _null("double"),
        "_before": F.when(~inside, ts),
    }

    def measured(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(k) for k in grain], ts.alias("_ts"), *[v.alias(k) for k, v in parts.items()])

    measures = {
        "_rows_in": F.sum("_n"),
        "_frequency": F.count("_id"),
        **{k: F.sum(k) for k in parts if k.startswith(("_amt", "_ord"))},
        "_min_in": F.min("_ts_in"),
        "_max_in": F.max("_ts_in"),
        "_last_before": F.max("_before"),
    }

    def by_days(rows: DataFrame) -> DataFrame:
        # The rows of a customer's day, by dimension.  All but the day's first row have a gap of 0.
        days = measured(rows).groupBy(*grain, F.to_date("_ts").alias("_d")).agg(F.min("_ts").alias("_first"), *[v.alias(k) for k, v in measures.items()])
        in_order = Window.partitionBy(*gap_keys).orderBy("_d", "_first", *[F.col(d).asc_nulls_first() for d in ties])
        days = days.withColumn("_gap", F.datediff("_d", F.lag("_d").over(in_order)).cast("long"))
        counted = F.col("_first") >= period.start_ts()
        folds = {"_min_in": F.min, "_max_in": F.max, "_last_before": F.max}
        return days.groupBy(*grain).agg(
            F.sum(F.when(counted, F.col("_gap"))).alias("_lat_sum"),
            F.count_if(counted & F.col("_gap").isNull()).alias("_null_gaps"),
            *[folds.get(k, F.sum)(k).alias(k) for k in measures],
        )

    if ties and gap_dims:
        # Split by product or organization, most days hold a single row, so summing them up before the shuffle would not make them fewer.
        few, many = _apart_if_frequent(base.select(*grain, "tranx_date", "amount", *["orders"] * has_orders), gap_keys)
        agg = by_days(few).unionByName(by_days(many))
    elif ties:
        agg = by_days(base)
    else:
        agg = measured(base).groupBy(*grain).agg(*[v.alias(k) for k, v in measures.items()])
    agg = with_totals(agg)
    if ties:
        latency = F.coalesce(
            F.col("_lat_sum"), F.when(F.col("_rows_in") > F.col("_null_gaps"), F.lit(0).cast("long"))
        )
    else:
        latency = _latency_telescoped(F.col("_rows_in"), F.col("_min_in"), F.col("_max_in"), F.col("_last_before"))
    return _finish(agg, grain, period.start_lit(), period.end_lit(), has_orders, latency.cast("long"))


def period_profiles(tx: DataFrame, periods: DataFrame) -> DataFrame:
    """Customer profiles for many periods in one plan.

    ``periods`` has ``period_id``, ``start_date``, ``end_date`` and
    ``whole_end_day``; rows with NULL dates produce nothing.  Transactions are
    first reduced to one row per customer and day (keeping the midnight rows
    apart, for end bounds at midnight), each day learns the customer's
    previous active day, and the days are joined to the days of each period.
    The result is keyed by ``period_id`` and ``track_id``.
    """
    has_orders = "orders" in tx.columns
    ts = F.col("tranx_date")
    day = F.to_date(ts)
    midnight = ts == day.cast("timestamp_ntz")
    amt_c, amt_d = exact_parts("amount")
    ord_c, ord_d = exact_parts("orders") if has_orders else (_null("long"), _null(EXACT))
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.count("track_id").alias("_n_id"),
        F.min(ts).alias("_min_ts"),
        F.max(ts).alias("_max_ts"),
        F.count_if(midnight).alias("_n_mid"),
        F.count(F.when(midnight, F.col("track_id"))).alias("_n_id_mid"),
    ]
    amt_x, ord_x = beyond_exact("amount"), beyond_exact("orders") if has_orders else _null("double")
    parts = {"_amt_c": amt_c, "_amt_d": amt_d, "_amt_x": amt_x, "_ord_c": ord_c, "_ord_d": ord_d, "_ord_x": ord_x}
    for name, part in parts.items():
        aggs += [F.sum(part).alias(name), F.sum(F.when(midnight, part)).alias(f"{name}_mid")]
    daily = tx.where(ts.isNotNull()).groupBy("track_id", day.alias("_d")).agg(*aggs)
    daily = daily.withColumn("_prev", F.lag("_d").over(Window.partitionBy("track_id").orderBy("_d")))

    period_days = periods.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "period_id",
        "start_date",
        "end_date",
        F.col("whole_end_day"),
        F.explode(F.sequence("start_date", "end_date")).alias("_d"),
    )
    j = daily.join(period_days, "_d")
    full = F.col("whole_end_day") | (F.col("_d") < F.col("end_date"))

    def pick(whole: str, mid: Column) -> Column:
        return F.when(full, F.col(whole)).otherwise(mid)

    mid_ts = F.when(F.col("_n_mid") > 0, F.col("_d").cast("timestamp_ntz"))
    picked = {
        "_n": pick("_n", F.col("_n_mid")),
        "_id": pick("_n_id", F.col("_n_id_mid")),
        "_lo": pick("_min_ts", mid_ts),
        "_hi": pick("_max_ts", mid_ts),
        **{k: pick(k, F.col(f"{k}_mid")) for k in parts},
    }
    j = j.select("period_id", "start_date", "end_date", "track_id", "_d", "_prev", *[v.alias(k) for k, v in picked.items()])
    agg = (
        j.where(F.col("_n") > 0)
        .groupBy("period_id", "start_date", "end_date", "track_id")
        .agg(
            F.sum("_n").alias("_rows_in"),
            F.sum("_id").alias("_frequency"),
            F.min("_lo").alias("_min_in"),
            F.max("_hi").alias("_max_in"),
            *[F.sum(k).alias(k) for k in parts],
            F.min_by("_prev", "_d").alias("_first_prev"),
        )
    )
    agg = with_totals(agg)
    latency = _latency_telescoped(F.col("_rows_in"), F.col("_min_in"), F.col("_max_in"), F.col("_first_prev"))
    return _finish(agg, ("period_id", "track_id"), F.col("start_date"), F.col("end_date"), has_orders, latency)
