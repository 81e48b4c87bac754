"""Reports on how customers develop, compared with SQL written from their definitions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixtures import ts
from oracle import differences, duckdb_rows
from rfmforge.operators.period import explicit
from rfmforge.plans import catalog as C
from rfmforge.plans import closing, controls, customer_reports, label_use
from rfmforge.plans.customer_reports_sql import SQL
from rfmforge.plans.period_outputs import PeriodOutputs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report(spark, data_dir, name, folder):
    folder = os.path.join(data_dir, folder)
    expected = duckdb_rows(folder, SQL[name])
    got = getattr(customer_reports, name)(spark, folder)
    assert got.columns == list(expected.columns)
    assert len(expected) and differences(got, expected) == []


@pytest.mark.parametrize("parts", [1, 3, 4096])
def test_control_groups(spark, data_dir, tmp_path, monkeypatch, parts):
    monkeypatch.setattr(label_use, "PARTS", parts)
    folder = os.path.join(data_dir, "sf0.001")
    customers, buyers = C.customer_segments(spark, folder), C.table(spark, folder, "buyers")
    lists = label_use.campaign_lists(customers, buyers)
    active = buyers.where("status = 'active'").select(F.col("buyer_id").alias("track_id"))
    expected = customers.join(active, "track_id").select("track_id", "segments", "sub_segments", "monetary_value")
    assert differences(lists, expected.toPandas()) == []
    sizes = lists.groupBy("sub_segments").agg(F.count("*").alias("n"), F.count_if("in_control").alias("held")).collect()
    assert all(r["held"] == r["n"] // 10 for r in sizes) and any(r["held"] for r in sizes)
    again = label_use.campaign_lists(customers.repartition(7), buyers.repartition(5))
    assert differences(again, lists.toPandas()) == []
    label_use.write_campaigns(lists, str(tmp_path / "contacts"), str(tmp_path / "control"))
    assert spark.read.parquet(str(tmp_path / "control")).count() == sum(r["held"] for r in sizes)
    assert {p.name for p in (tmp_path / "contacts").glob("sub_segments=*")} == {f"sub_segments={r['sub_segments']}" for r in sizes}


# Made-up lines: one arrives after its month was closed, and another customer's only line is withdrawn later.
CLOSING_LINES = [
    ("A", ts("2024-01-31 00:00:00"), 10.0, 1.0, ts("2024-01-31 08:00:00")),
    ("A", ts("2024-01-10 00:00:00"), 5.0, 1.0, ts("2024-02-03 00:00:00")),
    ("B", ts("2024-02-10 10:00:00"), 7.0, 1.0, ts("2024-02-10 11:00:00")),
]


def test_closing_replaces_all_periods_at_once(spark, tmp_path):
    tx = spark.createDataFrame(CLOSING_LINES, "track_id string, tranx_date timestamp_ntz, amount double, orders double, arrived_at timestamp_ntz")
    periods = [explicit("2024-01-01", end) for end in ("2024-01-31", "2024-02-29")]
    outputs = PeriodOutputs(spark, str(tmp_path / "published"))

    def published(customers, _):
        rows = outputs.customers(customers.schema).select("end_date", "track_id", "monetary_value").collect()
        return sorted((r[0].month, r[1], r[2]) for r in rows)

    early = closing.close_periods(outputs, tx, periods, arrived="arrived_at")
    assert published(*early) == [(1, "A", 10.0), (2, "A", 15.0), (2, "B", 7.0)]
    # A run that stops before its last step changes nothing for readers.
    commit, outputs._commit = outputs._commit, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        closing.close_periods(outputs, tx, periods)
    assert published(*early) == [(1, "A", 10.0), (2, "A", 15.0), (2, "B", 7.0)]
    outputs._commit = commit
    assert published(*closing.close_periods(outputs, tx, periods)) == [(1, "A", 15.0), (2, "A", 15.0), (2, "B", 7.0)]
    # January has no sales any more, and only the periods of the run change.
    assert published(*closing.close_periods(outputs, tx.where("track_id = 'B'"), periods[:1])) == [(2, "A", 15.0), (2, "B", 7.0)]
    with pytest.raises(ValueError):
        closing.to_date_profiles(tx, periods[::-1])


def test_missing_lines_stop_the_accounts(spark, data_dir):
    tx = C.lines_tx(spark, os.path.join(data_dir, "sf0.001"))
    customers = C.customer_segments(spark, os.path.join(data_dir, "sf0.001"))
    with pytest.raises(ValueError, match="customer table holds"):
        controls.account_for_lines(tx, C.YEAR_2024, customers.where("frequency > 1"))


def test_tables_without_rows(spark, data_dir):
    tx = C.lines_tx(spark, os.path.join(data_dir, "sf0.001")).where("false")
    from rfmforge.plans import customer_history as H

    labels = H.quarter_labels(tx, 2024, 2024)
    empty = (H.cohort_retention(tx), H.overdue_customers(tx), H.label_history(labels), H.sales_by_earlier_label(tx, labels))
    assert [df.count() for df in empty] == [0, 0, 0, 0]
    customers = C.segments(tx, explicit(dt.date(2024, 1, 1), dt.date(2024, 12, 31)), dims=())[0]
    assert controls.account_for_lines(tx, C.YEAR_2024, customers).agg(F.sum("lines")).first()[0] == 0
