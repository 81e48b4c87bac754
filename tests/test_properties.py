"""Invariants of the customer table on generated transaction tables (all rows made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import differences
from rfmforge.operators.period import explicit
from rfmforge.operators.schema import normalize
from rfmforge.operators.summary import segment_summary
from rfmforge.plans.rfm import segments

SCHEMA = "customer_id string, tranx_date timestamp_ntz, gross_amount double, quantity double"
MAPPING = {"customer_id": "track_id", "tranx_date": "tranx_date", "gross_amount": "amount", "quantity": "orders"}
PERIOD = explicit("2024-01-01", "2024-03-31")
BASE = dt.datetime(2023, 12, 1)

row = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "GUEST", "GUEST "])),
    st.one_of(st.none(), st.integers(0, 140 * 24).map(lambda h: BASE + dt.timedelta(hours=h))),
    st.one_of(st.none(), st.integers(-5000, 50000).map(lambda c: c / 100)),
    st.one_of(st.none(), st.integers(-3, 20).map(float)),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60))
def test_customer_table_invariants(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    customers, _ = segments(normalize(df, MAPPING), PERIOD)
    got = customers.toPandas()
    # Row order and partitioning change nothing.
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    again, _ = segments(normalize(shuffled, MAPPING), PERIOD)
    assert differences(again, got) == []
    # Frequencies add up to the period's rows with an id.
    in_period = df.where(PERIOD.contains(F.col("tranx_date")) & F.col("customer_id").isNotNull()).count()
    assert int(got["frequency"].sum()) == in_period
    # Scores are monotone in their measures.
    for measure, s, sign in (("recency", "r_score", -1), ("frequency", "f_score", 1)):
        ordered = got.dropna(subset=[measure]).sort_values(measure)
        diffs = ordered[s].diff().dropna() * sign
        assert (diffs >= 0).all()
    # Segment totals equal customer totals.
    if len(got):
        summary = segment_summary(customers).toPandas()
        assert int(summary["total_frequency"].sum()) == int(got["frequency"].sum())
        assert int(summary["total_customers"].sum()) == int(got["track_id"].notna().sum())
