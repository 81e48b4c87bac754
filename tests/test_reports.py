"""Reports whose answers are bounds or laws rather than fixed rows."""

import os

from pyspark.sql import functions as F
from rfmforge.operators.period import in_period
from rfmforge.plans import catalog as C


def test_approx_distinct_buyers_within_ten_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r["product"]: r for r in C.approx_distinct_buyers_by_category(spark, folder).collect()}
    rows = in_period(C.lines_tx(spark, folder), C.YEAR_2024)
    exact = {r["product"]: r for r in rows.groupBy("product").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("track_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, r in exact.items():
        assert got[key]["lines"] == r["lines"]
        assert abs(got[key]["approx_buyers"] - r["n"]) <= 0.1 * r["n"]


def test_clusters_cover_every_profile(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = C.rfm_kmeans_clusters(spark, folder)
    assert got.count() == C.customer_profile_2024(spark, folder).count()
    assert got.where(F.col("cluster").isNull()).count() == 0
    assert got.select("cluster").distinct().count() > 1


def test_approx_scores_differ_only_near_cuts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = C.rfm_scores(spark, folder)
    approx = C.rfm_scores_approx(spark, folder)
    j = exact.alias("e").join(approx.alias("a"), F.col("e.track_id").eqNullSafe(F.col("a.track_id")))
    assert j.count() == exact.count() == approx.count()
    # Identity of the measures, and scores within one step of the exact ones.
    assert j.where(~F.col("e.monetary_value").eqNullSafe(F.col("a.monetary_value"))).count() == 0
    for s in ("r_score", "f_score", "m_score"):
        assert j.where(F.abs(F.col(f"e.{s}") - F.col(f"a.{s}")) > 1).count() == 0
