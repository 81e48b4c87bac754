import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import MAPPING, SCHEMA
from rfmforge.operators.period import explicit, in_period
from rfmforge.plans import catalog
from rfmforge.plans.period_outputs import PeriodOutputs
from rfmforge.plans.rfm import rfm


def rows_in(spark, start, end, **more):
    times = ["2024-01-01 05:59:59", "2024-01-01 06:00:00", "2024-01-31 00:00:00", "2024-01-31 12:00:00", "2024-01-31 12:00:01", None]
    tx = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("tranx_date"))
    return [str(r["tranx_date"]) for r in in_period(tx, explicit(start, end, **more)).orderBy("tranx_date").collect()]


def test_bounds_with_a_time_of_day(spark):
    inside = ["2024-01-01 06:00:00", "2024-01-31 00:00:00", "2024-01-31 12:00:00"]
    assert rows_in(spark, "2024-01-01 06:00:00", "2024-01-31T12:00:00") == inside
    assert rows_in(spark, dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 31, 12)) == inside
    assert rows_in(spark, dt.datetime(2024, 1, 1), "2024-01-31 00:00:00") == rows_in(spark, "2024-01-01", "2024-01-31")
    assert len(rows_in(spark, "2024-01-01 06:00:00", "2024-01-31 12:00:00", whole_end_day=True)) == 4
    with pytest.raises(ValueError):
        explicit("2024-01-01 12:00:00", "2024-01-01 06:00:00")


def test_each_period_keeps_its_latest_complete_output(spark, tmp_path):
    schema = "track_id string, start_date date, end_date date"
    whole = spark.sql("select 'a' track_id, date'2024-01-01' start_date, date'2024-12-31' end_date")
    half = spark.sql("select 'b' track_id, date'2024-01-01' start_date, date'2024-06-30' end_date")
    year, first_half = explicit("2024-01-01", "2024-12-31"), explicit("2024-01-01", "2024-06-30")
    outputs = PeriodOutputs(spark, str(tmp_path / "out"))

    def found():
        read = [(r["track_id"], str(r["end_date"])) for r in outputs.customers(schema).collect()]
        assert sorted(r["track_id"] for r in outputs.summary("track_id string").collect()) == sorted(t for t, _ in read)
        return sorted(read)

    assert found() == []
    for period, table in ((first_half, half), (year, whole), (year, whole)):
        outputs.replace(period, table, table.select("track_id"))
    assert found() == [("a", "2024-12-31"), ("b", "2024-06-30")]

    # Made up for the test: the run stops after the first of its two tables.
    stops = half.select(F.raise_error(F.lit("stopped")).cast("string").alias("track_id"))
    with pytest.raises(Exception, match="stopped"):
        outputs.replace(first_half, half.withColumn("track_id", F.lit("c")), stops)
    assert found() == [("a", "2024-12-31"), ("b", "2024-06-30")]

    outputs.replace(first_half, half.limit(0), half.limit(0).select("track_id"))
    assert found() == [("a", "2024-12-31")]


def test_huge_amounts_are_not_left_out(spark):
    day = dt.datetime(2024, 1, 5)
    rows = [("A", day, 1e21, 1e22), ("A", day, 5.0, 1.0), ("B", day, 7.25, 2.0), ("C", day, float("nan"), 1.0)]
    result = rfm(spark.createDataFrame(rows, SCHEMA), MAPPING, "2024-01-01", "2024-01-31")
    spent = {r["track_id"]: (r["monetary_value"], r["total_orders"]) for r in result.customers.collect()}
    assert spent == {"A": (1e21, 1e22), "B": (7.25, 2.0), "C": (None, 1.0)}
    summary = result.summary.collect()
    assert sum(r["total_monetary_value"] or 0 for r in summary) == 1e21
    assert max(r["max_monetary_value"] or 0 for r in summary) == 1e21
    assert sum(r["total_orders"] for r in summary) == 1e22


def test_cells_without_customers_are_missing(spark, monkeypatch):
    rows = [("a", 5, 1, 10.0, 1), ("b", 9, 2, 20.0, 1), (None, 400, 0, 9999.0, 1)]
    profile = spark.createDataFrame(rows, "track_id string, recency int, frequency long, monetary_value double, total_latency long")
    monkeypatch.setattr(catalog, "_profile_2024", lambda *_: profile)
    cells = catalog.rfm_scores_by_cell_approx(spark, "").collect()
    assert sum(r["customers"] for r in cells) == 2 and all(r["customers"] > 0 for r in cells)
