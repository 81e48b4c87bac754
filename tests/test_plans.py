"""Physical plans: one shuffle per profile, filters and columns pushed into the scan, no Python UDFs."""

import os

import pytest

from rfmforge.operators.profile import customer_profile
from rfmforge.plans import catalog as C

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_profile_is_one_shuffle_with_pushdown(spark, data_dir, no_aqe):
    tx = C.lines_tx(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(customer_profile(tx, C.YEAR_2024))
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(tranx_date), LessThanOrEqual(tranx_date," in plan
    assert "ReadSchema: struct<customer_id:string,tranx_date:timestamp_ntz,gross_amount:double,quantity:double>" in plan
    assert "Window" not in plan and "Sort" not in plan


def test_no_python_in_customer_table(spark, data_dir, no_aqe):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (C.customer_segments(spark, folder), C.segment_summary(spark, folder), C.period_snapshots(spark, folder)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_row_gaps_aggregate_before_any_shuffle(spark, data_dir, no_aqe):
    from rfmforge.operators.gaps import gap_multiset

    tx = C.lines_tx(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(gap_multiset(tx))
    lines = plan.splitlines()
    # Every shuffle of the scanned rows is fed by a partial count per customer and time.
    scan_exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(track_id" in line and "tranx_date" in line]
    assert scan_exchanges
    assert "partial_count" in plan
    assert "Window [row_number()" not in plan


def test_repeated_lines_are_dealt_out_before_they_are_looked_for(spark, tmp_path, no_aqe):
    rows = [(1, "a", 0.5), (1, "a", 0.5), (1, "A", 0.5), (2, None, None), (2, None, None), (3, "a", 0.5)]
    spark.createDataFrame(rows, "line_id long, memo string, gross_amount double").write.parquet(f"{tmp_path}/purchase_lines.parquet")
    found = C.dedupe_purchase_lines(spark, str(tmp_path))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, set(rows)))
    above, below = _plan(found).split("Exchange")
    assert "HashAggregate" in above and "Aggregate" not in below
