"""Profiles, cuts, scores, tiers and labels on hand-made tables."""

import pytest
from pyspark.sql import functions as F

import rfmforge as rf
from fixtures import FIVE_CUSTOMERS, MAPPING, SCHEMA, ts
from rfmforge.functions.labels import label_table, tier_of_sum
from rfmforge.operators.period import explicit
from rfmforge.plans.rfm import segments

JAN = explicit("2024-01-01", "2024-01-31")


def _customers(spark, rows, period=JAN):
    tx = rf.normalize(spark.createDataFrame(rows, SCHEMA), MAPPING)
    customers, cuts = segments(tx, period)
    return {r["track_id"]: r for r in customers.collect()}, {r["measure"]: r for r in cuts.collect()}


def test_five_customers(spark):
    got, cuts = _customers(spark, FIVE_CUSTOMERS)
    assert set(got) == {"A", "B", "C", "D", "E"}
    assert [cuts["recency"][q] for q in ("q20", "q40", "q60", "q80")] == [0, 6, 10, 19]
    assert [cuts["frequency"][q] for q in ("q20", "q40", "q60", "q80")] == [1, 2, 3, 4]
    assert [cuts["monetary_value"][q] for q in ("q20", "q40", "q60", "q80")] == [10, 150, 200, 400]
    expected = {
        "A": (0, 5, 500.0, 5.0, 40, "555", "High Value Segment", "Champions"),
        "B": (6, 4, 200.0, 8.0, 20, "443", "High Value Segment", "Loyal"),
        "C": (10, 3, 150.0, 1.0, 19, "332", "Mid Value Segment", "Potential Loyalist"),
        "D": (25, 2, 400.0, 4.0, 3, "124", "Mid Value Segment", "Hibernating"),
        "E": (19, 1, 10.0, 1.0, None, "211", "Low Value Segment", "At Risk"),
    }
    for cid, exp in expected.items():
        r = got[cid]
        assert (
            r["recency"], r["frequency"], r["monetary_value"], r["total_orders"], r["total_latency"],
            r["rfm_score"], r["segments"], r["sub_segments"],
        ) == exp, cid


def test_whole_end_day(spark):
    got, _ = _customers(spark, FIVE_CUSTOMERS, explicit("2024-01-01", "2024-01-31", whole_end_day=True))
    e = got["E"]
    assert (e["recency"], e["frequency"], e["monetary_value"], e["total_latency"]) == (0, 2, 80.0, 19)
    assert {k: v["rfm_score"] for k, v in got.items()} == {"A": "555", "B": "343", "C": "232", "D": "114", "E": "511"}


def test_trailing_days_matches_whole_end_day(spark):
    tx = rf.normalize(spark.createDataFrame(FIVE_CUSTOMERS, SCHEMA), MAPPING)
    period = rf.trailing(tx, 30)
    assert (str(period.start), str(period.end), period.whole_end_day) == ("2024-01-01", "2024-01-31", True)


def test_null_id_and_null_amount(spark):
    rows = FIVE_CUSTOMERS + [(None, ts("2024-01-15 00:00:00"), 30.0, 1.0), ("H", ts("2024-01-16 00:00:00"), None, 1.0)]
    got, _ = _customers(spark, rows)
    assert len(got) == 7
    assert got[None]["frequency"] == 0 and got[None]["rfm_score"] == "311"
    assert got["H"]["monetary_value"] is None and got["H"]["rfm_score"] == "315"
    assert {k: got[k]["rfm_score"] for k in "ABCDE"} == {"A": "555", "B": "543", "C": "432", "D": "134", "E": "211"}


def test_lone_customer(spark):
    got, _ = _customers(spark, [("A", ts("2024-01-10 00:00:00"), 10.0, 1.0)])
    a = got["A"]
    assert (a["rfm_score"], a["segments"], a["sub_segments"], a["total_latency"]) == (
        "511", "Mid Value Segment", "Price Sensitive", None,
    )


def test_empty_period_keeps_schema(spark):
    tx = rf.normalize(spark.createDataFrame(FIVE_CUSTOMERS, SCHEMA), MAPPING)
    customers, cuts = segments(tx, explicit("2030-01-01", "2030-12-31"))
    assert customers.count() == 0
    assert "sub_segments" in customers.columns
    assert all(r["q20"] is None for r in cuts.collect())
    assert rf.segment_summary(customers).count() == 0


def test_bad_text_becomes_null(spark):
    # Made-up bad values: a non-number amount and an empty time.
    df = spark.createDataFrame([("A", "", "x", "1")], "customer_id string, tranx_date string, gross_amount string, quantity string")
    row = rf.normalize(df, MAPPING).first()
    assert row["tranx_date"] is None and row["amount"] is None and row["orders"] == 1.0


@pytest.mark.parametrize(
    "mapping",
    [
        {"customer_id": "track_id", "tranx_date": "tranx_date"},
        {"customer_id": "track_id", "tranx_date": "tranx_date", "gross_amount": "amount", "quantity": "comment"},
        {"customer_id": "track_id", "tranx_date": "tranx_date", "gross_amount": "amount", "quantity": "track_id"},
        {"customer_id": "track_id", "tranx_date": "tranx_date", "gross_amount": "amount", "nope": "orders"},
    ],
)
def test_bad_mapping_raises(spark, mapping):
    df = spark.createDataFrame(FIVE_CUSTOMERS, SCHEMA)
    with pytest.raises(ValueError):
        rf.normalize(df, mapping)


def test_all_codes(spark):
    table = label_table()
    assert len(table) == 125
    tiers = [tier_of_sum(int(c[0]) + int(c[1]) + int(c[2])) for c in table]
    assert (tiers.count("Low Value Segment"), tiers.count("Mid Value Segment"), tiers.count("High Value Segment")) == (20, 70, 35)
    assert len({(tier_of_sum(sum(map(int, c))), lab) for c, lab in table.items()}) == 24
    counts = {}
    for lab in table.values():
        counts[lab] = counts.get(lab, 0) + 1
    assert counts == {
        "Champions": 1, "Loyal": 15, "New": 5, "Recent": 5, "Potential Loyalist": 18, "Faithful": 12,
        "Price Sensitive": 10, "Cant Lose Them": 2, "Hibernating": 13, "Inactive": 10, "At Risk": 25, "Promising": 9,
    }
    assert table["332"] == "Potential Loyalist" and table["545"] == "New"
    # The Spark lookup agrees with the table for every code.
    from rfmforge.functions.labels import behaviour_label

    codes = spark.createDataFrame([(int(c[0]), int(c[1]), int(c[2]), lab) for c, lab in table.items()], "r int, f int, m int, lab string")
    bad = codes.where(behaviour_label(F.col("r"), F.col("f"), F.col("m")) != F.col("lab")).count()
    assert bad == 0


def test_one_segment_summary(spark):
    from pyspark.sql import Row

    base = dict(min_tranx_date=None, max_tranx_date=None, start_date=JAN.start, end_date=JAN.end, segments="High Value Segment", sub_segments="Loyal")
    rows = [
        Row(track_id="B", recency=6, frequency=4, monetary_value=200.0, total_orders=8.0, total_latency=20, r_score=4, f_score=4, m_score=3, rfm_score="443", rfm_score_avg=3.67, final_rfm_score=11, **base),
        Row(track_id="K", recency=1, frequency=7, monetary_value=300.01, total_orders=7.0, total_latency=None, r_score=5, f_score=4, m_score=4, rfm_score="544", rfm_score_avg=4.33, final_rfm_score=13, **base),
    ]
    schema = (
        "track_id string, recency int, frequency bigint, monetary_value double, total_orders double, total_latency bigint, "
        "r_score int, f_score int, m_score int, rfm_score string, rfm_score_avg double, final_rfm_score int, "
        "min_tranx_date timestamp_ntz, max_tranx_date timestamp_ntz, start_date date, end_date date, segments string, sub_segments string"
    )
    s = rf.segment_summary(spark.createDataFrame(rows, schema)).first()
    assert s["total_customers"] == 2
    assert (s["monetary_value_range"], s["range_of_recency"], s["range_of_frequency"], s["range_of_rfm_score"]) == (
        "200.00-300.01", "1-6 days", "4-7", "11-13",
    )
    assert s["avg_monetary_value"] == 250.01
    assert (s["r_score"], s["f_score"], s["m_score"], s["final_rfm_score"], s["rfm_score_avg"]) == (4.5, 4.0, 3.5, 12.0, 4.0)
    assert (s["total_recency"], s["total_frequency"], s["total_monetary_value"], s["total_orders"]) == (7, 11, 500.01, 15.0)
    assert (s["total_latency"], s["avg_latency"], s["date_range"]) == (20, 20.0, "2024-01-01-2024-01-31")
