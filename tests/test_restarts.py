"""Restarts and re-applied batches change nothing (input files are written by the test)."""

import os

from pyspark.sql import functions as F

from oracle import differences
from rfmforge.operators.period import explicit
from rfmforge.operators.profile import customer_profile
from rfmforge.plans import catalog as C
from rfmforge.plans import periods as P
from rfmforge.plans.incremental import merge_arrivals, stored_profiles
from rfmforge.sources.feed import clean_feed, quarantine
from rfmforge.streaming import jobs as S

PERIOD = explicit("2022-01-01", "2024-12-31", whole_end_day=True)


def _halves(spark, data_dir, name, split_col):
    df = C.table(spark, os.path.join(data_dir, "sf0.001"), name)
    cut = df.approxQuantile(split_col, [0.5], 0.0)[0]
    return df, df.where(F.col(split_col) <= cut), df.where(F.col(split_col) > cut)


def test_profile_stream_restarts_without_double_counting(spark, data_dir, tmp_path):
    df, first, second = _halves(spark, data_dir, "purchase_lines", "line_id")
    src, ck, table = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "table")
    first.write.parquet(f"{src}/part1")
    def stream():
        return spark.readStream.schema(df.schema).parquet(f"{src}/*")

    S.profile_stream(stream(), C.JOB_MAPPING, PERIOD, ck, table).awaitTermination()
    S.profile_stream(stream(), C.JOB_MAPPING, PERIOD, ck, table).awaitTermination()  # nothing new
    second.write.parquet(f"{src}/part2")
    S.profile_stream(stream(), C.JOB_MAPPING, PERIOD, ck, table).awaitTermination()
    got = S.current_profiles(spark, table, PERIOD)
    batch = customer_profile(C.normalize(df, C.JOB_MAPPING), PERIOD).select(*got.columns)
    assert differences(got, batch.toPandas()) == []


def test_feed_ingest_restarts_without_loss_or_repeat(spark, data_dir, tmp_path):
    df, first, second = _halves(spark, data_dir, "purchase_feed", "record_no")
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    typed, bad = str(tmp_path / "typed"), str(tmp_path / "bad")
    first.write.parquet(f"{src}/part1")
    def stream():
        return spark.readStream.schema(df.schema).parquet(f"{src}/*")

    S.feed_ingest_stream(stream(), ck, typed, bad).awaitTermination()
    second.write.parquet(f"{src}/part2")
    S.feed_ingest_stream(stream(), ck, typed, bad).awaitTermination()
    assert differences(S.ingested(spark, typed), clean_feed(df).toPandas()) == []
    assert differences(S.ingested(spark, bad), quarantine(df).toPandas()) == []


def test_merging_arrivals_again_changes_nothing(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    tx = C.normalize(C.table(spark, folder, "purchase_lines"), C.JOB_MAPPING, keep=("arrived_at",))
    path = str(tmp_path / "profiles")
    # The first delivery ends within a day, so that day has to be merged again.
    merge_arrivals(tx.where("arrived_at < timestamp_ntz'2024-03-05 12:00:00'"), "arrived_at", C.YEAR_2024, path)
    first = spark.read.parquet(path).select("arrived_on").distinct().count()
    for _ in range(2):
        merge_arrivals(tx, "arrived_at", C.YEAR_2024, path)
        expected = C.customer_profile_2024(spark, folder).toPandas()
        assert differences(stored_profiles(spark, path, C.YEAR_2024), expected) == []
    days = tx.where(C.YEAR_2024.upper(F.col("tranx_date"))).select(F.to_date("arrived_at")).distinct().count()
    assert first < spark.read.parquet(path).select("arrived_on").distinct().count() == days


def test_snapshot_rerun_replaces_only_its_period(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    tx = C.lines_tx(spark, folder).select("track_id", "tranx_date", "amount", "orders")
    periods = P.resolve_periods(C.table(spark, folder, "analysis_periods"), tx)
    customers, _ = P.period_segments(tx, periods)
    snaps = customers.select("period_id", "track_id", "frequency", "segments", "sub_segments")
    path = str(tmp_path / "history")
    P.save_snapshots(snaps, periods, path)
    full = P.read_snapshots(spark, path).toPandas()
    P.save_snapshots(snaps, periods.where("period_id = 51"), path)  # rerun one period
    again = P.read_snapshots(spark, path)
    assert differences(again.select(*full.columns), full) == []
    # A rerun with fewer rows for that period replaces exactly its rows.
    P.save_snapshots(snaps.where("frequency > 1"), periods.where("period_id = 51"), path)
    after = P.read_snapshots(spark, path)
    assert after.where(F.col("period_id") != 51).count() == snaps.where(F.col("period_id") != 51).count()
    assert after.where(F.col("period_id") == 51).count() == snaps.where((F.col("period_id") == 51) & (F.col("frequency") > 1)).count()
    # A period without customers loses its old rows.
    P.save_snapshots(snaps.where("false"), periods.where("period_id = 51"), path)
    emptied = P.read_snapshots(spark, path)
    assert emptied.where("period_id = 51").count() == 0 < emptied.count() == after.where("period_id != 51").count()
