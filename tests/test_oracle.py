"""Reports compared with DuckDB SQL written from their definitions."""

import os

import pytest

from oracle import differences, duckdb_rows
from rfmforge.plans import catalog as C
from rfmforge.plans.reference_sql import ORACLE_SQL

REPORTS = {
    "canonical_transactions": C.canonical_transactions,
    "transactions_in_period": C.transactions_in_period,
    "dedupe_purchase_lines": C.dedupe_purchase_lines,
    "customer_profile": C.customer_profile_2024,
    "profile_by_product": C.profile_by_product,
    "profile_by_country": C.profile_by_country,
    "profile_by_customer_type": C.profile_by_customer_type,
    "profile_by_organization": C.profile_by_organization,
    "purchase_gaps": C.purchase_gaps_all,
    "purchase_gaps_by_product": C.purchase_gaps_by_product,
    "purchase_gaps_by_organization": C.purchase_gaps_by_organization,
    "quintile_cutpoints": C.quintile_cutpoints_2024,
    "rfm_scores": C.rfm_scores,
    "customer_segments": C.customer_segments,
    "customer_segments_by_product": C.customer_segments_by_product,
    "customer_segments_deduped": C.customer_segments_deduped,
    "value_tier_counts": C.value_tier_counts,
    "segment_summary": C.segment_summary,
    "segment_summary_by_product": C.segment_summary_by_product,
    "segment_summary_by_country": C.segment_summary_by_country,
    "segment_summary_by_customer_type": C.segment_summary_by_customer_type,
    "segment_summary_by_organization": C.segment_summary_by_organization,
    "score_cell_rollup": C.score_cell_rollup,
    "score_cell_rollup_by_product": C.score_cell_rollup_by_product,
    "basket_size": C.basket_size,
    "basket_by_segment": C.basket_by_segment,
    "top_spenders_per_label": C.top_spenders_per_label,
    "register_orphans": C.register_orphans,
    "dimension_drift_customers": C.dimension_drift_customers,
    "feed_typed_rows": C.feed_typed_rows,
    "feed_quarantine": C.feed_quarantine,
    "nested_orders_flat": C.nested_orders_flat,
    "analysis_period_bounds": C.analysis_period_bounds,
    "rfm_job_orders_entry": C.rfm_job_orders_entry,
    "rfm_job_event_purchases": C.rfm_job_event_purchases,
    "rfm_job_lines_view": C.rfm_job_lines_view,
    "rfm_all_sources": C.rfm_all_sources,
    "cutpoints_by_period": C.cutpoints_by_period,
    "period_snapshots": C.period_snapshots,
    "segment_counts_per_period": C.segment_counts_per_period,
    "segment_migration": C.segment_migration,
    "rolling_trailing_segments": C.rolling_trailing_segments,
    "late_arrival_impact": C.late_arrival_impact,
    "segment_summary_by_register": C.segment_summary_by_register,
    "rfm_job_text_feed": C.rfm_job_text_feed,
    "rfm_job_nested_orders": C.rfm_job_nested_orders,
}

# Tables with NULLs, repeated rows and repeated keys, for the reports most
# sensitive to them.
ODD = (
    "customer_profile",
    "profile_by_country",
    "profile_by_organization",
    "purchase_gaps",
    "customer_segments",
    "segment_summary",
    "feed_quarantine",
    "dedupe_purchase_lines",
    "period_snapshots",
    "late_arrival_impact",
)


def test_every_sql_query_has_a_report():
    assert set(ORACLE_SQL) == set(REPORTS)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_small_scale(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    assert differences(REPORTS[name](spark, folder), duckdb_rows(folder, ORACLE_SQL[name])) == []


@pytest.mark.parametrize("name", ODD)
def test_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    assert differences(REPORTS[name](spark, folder), duckdb_rows(folder, ORACLE_SQL[name])) == []
