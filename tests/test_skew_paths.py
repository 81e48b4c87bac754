"""The skew-proof shortcuts agree with the plain definitions on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import Window

import rfmforge as rf
from oracle import differences
from rfmforge.operators import gaps as G
from rfmforge.operators import profile as P
from rfmforge.operators.gaps import gap_multiset, purchase_gaps, window_gaps
from rfmforge.operators.period import explicit
from rfmforge.operators.profile import customer_profile, period_profiles

SCHEMA = "track_id string, tranx_date timestamp_ntz, amount double, orders double, country string, product string"


def _rows():
    base = dt.datetime(2024, 1, 1)
    rows = []
    # A hot customer with many rows, ties at the same time, NULL times and NULL dimensions.
    for i in range(300):
        t = base + dt.timedelta(hours=7 * (i % 90), minutes=(i % 3))
        rows.append(("HOT", t, float(i % 17), 1.0, ["DE", "de", None][i % 3], ["A", "B"][i % 2]))
    rows += [("HOT", None, 5.0, 1.0, "DE", "A"), (None, base, 1.0, 1.0, None, None), (None, None, 2.0, 1.0, "FR", "B")]
    rows += [("X", base + dt.timedelta(days=3), 10.0, 2.0, "FR", "A"), ("X", base + dt.timedelta(days=3), 11.0, 2.0, None, "A")]
    rows += [("Y", base - dt.timedelta(days=40), 3.0, 1.0, "NL", "B"), ("Y", base + dt.timedelta(days=5), 4.0, 1.0, "NL", "B")]
    return rows


def _brute_profile(tx, period, dims, gap_dims):
    ties = [d for d in dims if d not in gap_dims]
    order = [F.col("tranx_date").asc_nulls_first()] + [F.col(d).asc_nulls_first() for d in ties]
    w = Window.partitionBy("track_id", *gap_dims).orderBy(*order)
    g = tx.withColumn("_gap", F.datediff("tranx_date", F.lag("tranx_date").over(w)))
    inside = g.where(period.contains(F.col("tranx_date")))
    return inside.groupBy("track_id", *dims).agg(F.count("track_id").alias("frequency"), F.sum("_gap").cast("long").alias("total_latency"))


def test_profile_latency_paths(spark):
    tx = spark.createDataFrame(_rows(), SCHEMA)
    period = explicit("2024-01-02", "2024-03-20")
    for dims, gap_dims in (((), ()), (("country",), ()), (("product",), ("product",)), (("product", "country"), ("product",))):
        got = customer_profile(tx, period, dims, gap_dims).select("track_id", *dims, "frequency", "total_latency")
        expected = _brute_profile(tx, period, dims, gap_dims).toPandas()
        assert differences(got, expected) == [], dims


def test_profiles_do_not_depend_on_who_is_frequent(spark, monkeypatch):
    tx = spark.createDataFrame(_rows(), SCHEMA)
    period, dims = explicit("2024-01-02", "2024-03-20"), ("product", "country")
    expected = _brute_profile(tx, period, dims, ("product",)).toPandas()
    for frequent in (1, 3, 10_000):  # nobody, one customer, everybody
        monkeypatch.setattr(P, "FREQUENT", frequent)
        got = customer_profile(tx, period, dims)
        assert differences(got.select("track_id", *dims, "frequency", "total_latency"), expected) == [], frequent


def test_row_gaps_match_window(spark, monkeypatch):
    tx = spark.createDataFrame(_rows(), SCHEMA)
    for within in ((), ("product",)):
        expected = window_gaps(tx, within).toPandas()
        assert differences(purchase_gaps(tx, within), expected) == []
        assert differences(gap_multiset(tx, within), expected) == []
    # Tiny chunks force the spread-out expansion of large tie groups.
    monkeypatch.setattr(G, "CHUNK", 2)
    assert differences(gap_multiset(tx), window_gaps(tx).toPandas()) == []


def test_period_profiles_match_single_period(spark):
    tx = spark.createDataFrame(_rows(), SCHEMA).select("track_id", "tranx_date", "amount", "orders")
    periods = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), dt.date(2024, 2, 10), False), (2, dt.date(2024, 1, 1), dt.date(2024, 3, 1), True)],
        "period_id long, start_date date, end_date date, whole_end_day boolean",
    )
    many = period_profiles(tx, periods)
    for pid, s, e, whole in periods.collect():
        one = customer_profile(tx, explicit(s, e, whole)).toPandas()
        got = many.where(F.col("period_id") == pid).drop("period_id")
        assert differences(got, one) == [], pid


def test_approx_cuts_rank_bound(spark):
    prof = spark.range(0, 5000).select(
        F.col("id").cast("string").alias("track_id"),
        (F.col("id") % 97).cast("int").alias("recency"),
        (F.col("id") % 13).alias("frequency"),
        (F.col("id") * 1.37).alias("monetary_value"),
    )
    approx = {r["measure"]: r for r in rf.approx_quintile_cutpoints(prof).collect()}
    exact = {r["measure"]: r for r in rf.quintile_cutpoints(prof).collect()}
    values = {m: sorted(r[m] for r in prof.select(m).collect()) for m in ("recency", "frequency", "monetary_value")}
    for m, xs in values.items():
        n = len(xs)
        for i, q in enumerate(("q20", "q40", "q60", "q80")):
            k = -(-(i + 1) * n // 5)
            assert exact[m][q] == xs[k - 1]
            v = approx[m][q]
            ranks = [j + 1 for j, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - k) for r in ranks) <= 0.01 * n
