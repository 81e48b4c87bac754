"""Column names and types of the main tables."""

import os

import pytest

from rfmforge.plans import catalog as C

PROFILE = (
    "track_id string, frequency bigint, min_tranx_date timestamp_ntz, max_tranx_date timestamp_ntz, recency int, "
    "monetary_value double, total_orders double, start_date date, end_date date, total_latency bigint"
)
SCORES = "r_score int, f_score int, m_score int, rfm_score string, rfm_score_avg double, final_rfm_score int"
CUSTOMERS = f"{PROFILE}, {SCORES}, segments string, sub_segments string"
SUMMARY = (
    "segments string, sub_segments string, total_customers bigint, monetary_value_range string, "
    "range_of_recency string, range_of_frequency string, min_monetary_value double, max_monetary_value double, "
    "min_recency int, max_recency int, min_frequency bigint, max_frequency bigint, avg_monetary_value double, "
    "r_score double, f_score double, m_score double, range_of_rfm_score string, final_rfm_score double, "
    "rfm_score_avg double, date_range string, total_recency bigint, total_frequency bigint, "
    "total_monetary_value double, total_latency bigint, avg_latency double, total_orders double"
)
CELLS = (
    "r_score int, f_score int, m_score int, segments string, sub_segments string, rfm_score_avg double, "
    "start_date date, end_date date, total_customers bigint, total_recency bigint, total_frequency bigint, "
    "total_monetary_value double, total_orders double"
)
CUTS = "measure string, q20 double, q40 double, q60 double, q80 double"
GAPS = "track_id string, tranx_date timestamp_ntz, lag_diff int"


def _shape(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize(
    "report, expected",
    [
        (C.customer_profile_2024, PROFILE),
        (C.customer_segments, CUSTOMERS),
        (C.segment_summary, SUMMARY),
        (C.score_cell_rollup, CELLS),
        (C.quintile_cutpoints_2024, CUTS),
        (C.purchase_gaps_all, GAPS),
        (C.rfm_job_explicit_period, "uid string, " + CUSTOMERS),
    ],
)
def test_shapes(spark, data_dir, report, expected):
    assert _shape(report(spark, os.path.join(data_dir, "sf0.001"))) == expected
