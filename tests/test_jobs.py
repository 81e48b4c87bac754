"""The written jobs: same rows as the customer tables, outputs on disk, appends on rerun."""

import os
import tempfile

from pyspark.sql import functions as F

from oracle import differences, duckdb_rows
from rfmforge.plans import catalog as C
from rfmforge.plans import rfm
from rfmforge.plans.reference_sql import TRAILING_JOB_CUSTOMERS_SQL
from rfmforge.plans.rfm import run_rfm_job
from rfmforge.sources.files import read_csv


def _unique_uids(df):
    return df.where(F.col("uid").isNull()).count() == 0 and df.select("uid").distinct().count() == df.count()


def test_explicit_period_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = C.rfm_job_explicit_period(spark, folder)
    assert _unique_uids(got)
    assert differences(got.drop("uid"), C.customer_segments(spark, folder).toPandas()) == []


def test_by_product_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = C.rfm_job_by_product(spark, folder)
    assert _unique_uids(got)
    assert differences(got.drop("uid"), C.customer_segments_by_product(spark, folder).toPandas()) == []


def test_trailing_days_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = C.rfm_job_trailing_days(spark, folder)
    assert differences(got.drop("uid"), duckdb_rows(folder, TRAILING_JOB_CUSTOMERS_SQL)) == []


def test_outputs_written_and_appended(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="rfmforge-job-")
    args = (spark, os.path.join(folder, "purchase_lines.parquet"), C.JOB_MAPPING, f"{root}/customers", f"{root}/summary")
    first = run_rfm_job(*args, start="2024-01-01", end="2024-12-31")
    run_rfm_job(*args, start="2024-01-01", end="2024-12-31")
    customers = read_csv(spark, f"{root}/customers", first.customers.schema)
    summary = read_csv(spark, f"{root}/summary", first.summary.schema)
    assert customers.count() == 2 * first.customers.count()
    assert summary.count() == 2 * first.summary.count()
    assert differences(customers.limit(10**9).dropDuplicates(["uid"]).drop("uid").distinct(), first.customers.drop("uid").toPandas()) == []


def test_customer_table_is_only_stored_as_csv(spark, data_dir, monkeypatch):
    stored, keep = [], rfm.materialize
    monkeypatch.setattr(rfm, "materialize", lambda df, *name: stored.append(df.columns) or keep(df, *name))
    root = tempfile.mkdtemp(prefix="rfmforge-job-")
    lines = os.path.join(data_dir, "sf0.001", "purchase_lines.parquet")
    job = run_rfm_job(spark, lines, C.JOB_MAPPING, f"{root}/customers", f"{root}/summary", start="2024-01-01", end="2024-12-31")
    assert not any({"uid", "segments"} & set(columns) for columns in stored)
    # Rows scored again for the caller have the ids that were written.
    written = read_csv(spark, f"{root}/customers", job.customers.schema).select("uid", "track_id")
    assert differences(written, job.customers.select("uid", "track_id").toPandas()) == []
    assert written.select("uid").distinct().count() == written.count()


def test_all_dimension_job_keys(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = C.rfm_job_all_dimensions(spark, folder)
    keys = ["track_id", "product", "country", "customer_type", "organization"]
    assert got.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
    summary = C.segment_summary_all_dimensions(spark, folder)
    assert summary.agg(F.sum("total_frequency")).first()[0] == got.agg(F.sum("frequency")).first()[0]


def test_request_outcomes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    errors = {r["request_id"]: r["error"] for r in C.request_validation(spark, folder).collect()}
    assert errors[8] == "missing_role" and errors[9] == "unknown_role" and errors[10] == "repeated_role"
    assert errors[11] == "missing_period" and errors[12] == "bad_json"
    assert all(errors[i] is None for i in (1, 2, 3, 4, 5, 6, 7, 13, 14))


def test_request_runs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = {r["request_id"]: r for r in C.rfm_job_requests(spark, folder).collect()}
    assert {i for i, r in out.items() if r["status"] == "rejected"} == {8, 9, 10, 11, 12}
    assert all(out[i]["customers"] is None for i in (8, 9, 10, 11, 12))
    assert all(out[i]["status"] == "done" for i in (1, 2, 3, 4, 5, 6, 7, 13, 14))
    assert out[1]["customers"] == C.customer_segments(spark, folder).count()
    assert out[2]["customers"] == C.customer_segments_by_product(spark, folder).count()
    assert out[4]["customers"] == C.rfm_job_trailing_days(spark, folder).count()
    assert out[13]["customers"] == 0
