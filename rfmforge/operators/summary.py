"""Segment-level summaries of a scored customer table.

Every summary is one hash aggregate over the customer table (partial
aggregation before the shuffle), so the largest segment costs no more than
any other.  Means are rounded half away from zero to 2 places from exact
integer totals; money totals are summed as decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmforge.functions.money import EXACT, beyond_exact, exact, hundredths, plus_beyond, sum_doubles

SUMMARY_COLUMNS = (
    "segments",
    "sub_segments",
    "total_customers",
    "monetary_value_range",
    "range_of_recency",
    "range_of_frequency",
    "min_monetary_value",
    "max_monetary_value",
    "min_recency",
    "max_recency",
    "min_frequency",
    "max_frequency",
    "avg_monetary_value",
    "r_score",
    "f_score",
    "m_score",
    "range_of_rfm_score",
    "final_rfm_score",
    "rfm_score_avg",
    "date_range",
    "total_recency",
    "total_frequency",
    "total_monetary_value",
    "total_latency",
    "avg_latency",
)


def _mean(units: str, count: str) -> str:
    # Mean of exact whole hundredths, rounded half away from zero, in integer arithmetic.
    return f"CASE WHEN {count} > 0 THEN CAST(signum({units}) AS BIGINT) * ((2 * abs({units}) + {count}) DIV (2 * {count})) / 100.0D END"


def _money_text(cents: str) -> str:
    # Two fixed decimals from an exact number of cents, e.g. -100.00 or 300.01.
    # lpad would cut longer text, so only short values are padded.
    t = f"CAST(abs({cents}) AS STRING)"
    d = f"(CASE WHEN length({t}) < 3 THEN lpad({t}, 3, '0') ELSE {t} END)"
    sign = f"CASE WHEN {cents} < 0 THEN '-' ELSE '' END"
    return f"concat({sign}, substring({d}, 1, length({d}) - 2), '.', substring({d}, -2, 2))"


def _range(lo: str, hi: str, suffix: str = "") -> str:
    tail = f", '{suffix}'" if suffix else ""
    return f"CASE WHEN {lo} IS NOT NULL THEN concat({lo}, '-', {hi}{tail}) END"


def _cents(col: str) -> str:
    # NULL for values that a long of cents cannot hold; those are added up as doubles.
    return f"try_cast(round(try_cast({col} AS DECIMAL(38,2)) * 100) AS BIGINT)"


def _plain(value: str) -> str:
    # An amount as text: two fixed decimals, or the double itself where cents do not fit.
    return f"coalesce({_money_text(_cents(value))}, CAST({value} AS STRING))"


def segment_summary(customers: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """One row per tier, label and ``dims`` value with counts, ranges, means and totals.

    ``total_customers`` counts non-null ids, so the NULL-id profile adds
    nothing to it (it still counts in the other columns).  Ranges join min
    and max with ``-`` and are NULL when the minimum is.  ``total_orders``
    follows the 25 fixed columns when the table has it, then the dimensions.
    """
    dims = tuple(dims)
    has_orders = "total_orders" in customers.columns
    cents, avg_cents = _cents("monetary_value"), _cents("rfm_score_avg")
    aggs = [
        "count(track_id) AS total_customers",
        "min(monetary_value) AS min_monetary_value",
        "max(monetary_value) AS max_monetary_value",
        "min(recency) AS min_recency",
        "max(recency) AS max_recency",
        "min(frequency) AS min_frequency",
        "max(frequency) AS max_frequency",
        f"sum(CAST({cents} AS DECIMAL(20,0))) AS _sum_c",
        f"sum(CASE WHEN {cents} IS NULL THEN monetary_value END) AS _sum_x",
        "count(monetary_value) AS _n_m",
        "CAST(sum(r_score) AS BIGINT) AS _sum_r",
        "CAST(sum(f_score) AS BIGINT) AS _sum_f",
        "CAST(sum(m_score) AS BIGINT) AS _sum_m",
        "CAST(sum(final_rfm_score) AS BIGINT) AS _sum_s",
        "min(final_rfm_score) AS _min_s",
        "max(final_rfm_score) AS _max_s",
        f"sum({avg_cents}) AS _sum_avg_c",
        "count(rfm_score_avg) AS _n_avg",
        "count(1) AS _n",
        "max(start_date) AS _start",
        "max(end_date) AS _end",
        "CAST(sum(recency) AS BIGINT) AS total_recency",
        "CAST(sum(frequency) AS BIGINT) AS total_frequency",
        "CAST(sum(total_latency) AS BIGINT) AS total_latency",
        "count(total_latency) AS _n_lat",
    ]
    orders = []
    if has_orders:
        orders = [sum_doubles("total_orders").alias("total_orders")]
    agg = customers.groupBy("segments", "sub_segments", *dims).agg(*[F.expr(a) for a in aggs], *orders)
    total = "CASE WHEN _sum_x IS NULL THEN CAST(_sum_c AS DOUBLE) / 100.0D ELSE coalesce(CAST(_sum_c AS DOUBLE), 0.0D) / 100.0D + _sum_x END"
    out = [
        "segments",
        "sub_segments",
        "total_customers",
        f"{_range(_plain('min_monetary_value'), _plain('max_monetary_value'))} AS monetary_value_range",
        f"{_range('CAST(min_recency AS STRING)', 'CAST(max_recency AS STRING)', ' days')} AS range_of_recency",
        f"{_range('CAST(min_frequency AS STRING)', 'CAST(max_frequency AS STRING)')} AS range_of_frequency",
        "min_monetary_value",
        "max_monetary_value",
        "min_recency",
        "max_recency",
        "min_frequency",
        "max_frequency",
        f"CASE WHEN _sum_x IS NULL THEN {_mean('_sum_c', '_n_m')} ELSE round(({total}) / _n_m, 2) END AS avg_monetary_value",
        f"{_mean('_sum_r * 100', '_n')} AS r_score",
        f"{_mean('_sum_f * 100', '_n')} AS f_score",
        f"{_mean('_sum_m * 100', '_n')} AS m_score",
        f"{_range('CAST(_min_s AS STRING)', 'CAST(_max_s AS STRING)')} AS range_of_rfm_score",
        f"{_mean('_sum_s * 100', '_n')} AS final_rfm_score",
        f"{_mean('_sum_avg_c', '_n_avg')} AS rfm_score_avg",
        "concat(CAST(_start AS STRING), '-', CAST(_end AS STRING)) AS date_range",
        "total_recency",
        "total_frequency",
        f"{total} AS total_monetary_value",
        "total_latency",
        f"{_mean('total_latency * 100', '_n_lat')} AS avg_latency",
    ]
    if has_orders:
        out.append("total_orders")
    out += list(dims)
    return agg.selectExpr(*out)


def score_cells(customers: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Counts and totals per score cell (R, F, M) and ``dims``: at most 125 cells per dimension value.

    Tier, label and score mean are functions of the cell; ``total_customers``
    counts non-null ids; NULLs are skipped in the sums.
    """
    dims = tuple(dims)
    has_orders = "total_orders" in customers.columns
    aggs = [
        F.first("segments").alias("segments"),
        F.first("sub_segments").alias("sub_segments"),
        F.first("rfm_score_avg").alias("rfm_score_avg"),
        F.max("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.count("track_id").alias("total_customers"),
        F.sum("recency").cast("long").alias("total_recency"),
        F.sum("frequency").cast("long").alias("total_frequency"),
        plus_beyond(
            F.sum(hundredths("monetary_value").cast("decimal(20,0)")).cast("double") / 100.0, F.sum(F.when(hundredths("monetary_value").isNull(), F.col("monetary_value")))
        ).alias("total_monetary_value"),
    ]
    if has_orders:
        aggs.append(sum_doubles("total_orders").alias("total_orders"))
    return customers.groupBy("r_score", "f_score", "m_score", *dims).agg(*aggs)


def tier_label_counts(customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Customers (non-null ids) per ``keys``, tier and label present."""
    return customers.groupBy(*keys, "segments", "sub_segments").agg(F.count("track_id").alias("customers"))


def basket_by_segment(customers: DataFrame) -> DataFrame:
    """Average basket per tier and label: spend and quantity per sales line."""
    agg = customers.groupBy("segments", "sub_segments").agg(
        F.sum("frequency").cast("long").alias("lines"),
        F.sum(exact("monetary_value")).alias("_m"),
        F.sum(exact("total_orders")).alias("_o"),
        F.sum(beyond_exact("monetary_value")).alias("_mx"),
        F.sum(beyond_exact("total_orders")).alias("_ox"),
    )
    return agg.select(
        "segments",
        "sub_segments",
        "lines",
        plus_beyond(divide_half_away(F.col("_m"), F.col("lines")), F.round(F.try_divide("_mx", "lines"), 2)).alias("avg_basket_value"),
        plus_beyond(divide_half_away(F.col("_o"), F.col("lines")), F.round(F.try_divide("_ox", "lines"), 2)).alias("avg_basket_size"),
    )


def divide_half_away(total: Column, count: Column, places: int = 2) -> Column:
    """Exact decimal ``total / count`` rounded half away from zero; NULL for a 0 count or NULL total."""
    scale = 10**places
    units = total.cast(EXACT) * scale
    # Whole units below the quotient come from an exact remainder, so no
    # intermediate rounding can cross a half-way point.
    two_n = count.cast("decimal(20,0)") * 2
    magnitude = F.abs(units) * 2 + count.cast("decimal(20,0)")
    multiple = magnitude - F.pmod(magnitude, two_n)
    quotient = F.round(multiple / two_n, 0)
    return F.when(count > 0, (F.signum(units) * quotient.cast("double")) / scale)
