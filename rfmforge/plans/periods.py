"""RFM over many reporting periods in one Spark plan.

Instead of one job per period, transactions are reduced once to customer
days and joined to the days of every period (see
:func:`rfmforge.operators.profile.period_profiles`); cuts, scores and labels
are then computed per ``period_id``.  The period table is a small control
table; its days are joined by equality, so Spark can broadcast them when
they are small and shuffle them otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmforge.operators.cutpoints import quintile_cutpoints
from rfmforge.operators.profile import period_profiles
from rfmforge.operators.scoring import label, score
from rfmforge.sources.files import write_table
from rfmforge.sources.workspace import materialize

BROADCAST_CUT_ROWS = 300_000

PERIOD_COLUMNS = ("period_id", "start_date", "end_date", "whole_end_day", "end_bound")


def resolve_periods(periods: DataFrame, tx: DataFrame) -> DataFrame:
    """Concrete dates for fixed and trailing periods.

    A period with ``days`` ends on the date of the newest non-null
    ``tranx_date`` in ``tx`` and starts ``days`` earlier; fixed periods keep
    their dates.  ``end_bound`` is the exclusive upper time bound when the
    whole end day counts, else NULL (the bound is the end date's midnight).
    """
    newest = tx.agg(F.max("tranx_date").cast("date").alias("_newest"))
    j = periods.crossJoin(F.broadcast(newest))  # the newest date is one row
    trailing = F.col("days").isNotNull()
    end = F.when(trailing, F.col("_newest")).otherwise(F.col("end_date"))
    start = F.when(trailing, F.date_sub(F.col("_newest"), F.col("days"))).otherwise(F.col("start_date"))
    r = j.select("period_id", start.alias("start_date"), end.alias("end_date"), "whole_end_day")
    bound = F.when(F.col("whole_end_day"), F.date_add("end_date", 1).cast("timestamp_ntz"))
    return r.withColumn("end_bound", bound)


def trailing_at(spark: SparkSession, ends: Sequence[dt.date], days: int, whole_end_day: bool = True) -> DataFrame:
    """A period table of trailing ``days`` windows ending at each of ``ends``."""
    rows = [(i + 1, e - dt.timedelta(days=days), e, whole_end_day) for i, e in enumerate(ends)]
    return spark.createDataFrame(rows, "period_id long, start_date date, end_date date, whole_end_day boolean")


def month_ends(year: int) -> list[dt.date]:
    """The last day of every month of ``year``."""
    out = []
    for month in range(1, 13):
        first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(first_next - dt.timedelta(days=1))
    return out


def period_segments(tx: DataFrame, periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer tables of every period (keyed by ``period_id``) and their cuts."""
    return profile_segments(materialize(period_profiles(tx, periods)), periods)


def profile_segments(prof: DataFrame, periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer tables and cuts from stored profiles keyed by ``period_id``."""
    cuts = materialize(quintile_cutpoints(prof, ["period_id"], skeleton=periods))
    # Three rows per period.  A period id holds all of a period's customers, so
    # joining on it by shuffle would put each period in one task: broadcast the
    # cuts when the count proves them small, shuffle otherwise.
    small = cuts.count() <= BROADCAST_CUT_ROWS
    return label(score(prof, cuts, ["period_id"], broadcast_cuts=small)), cuts


def save_snapshots(snapshots: DataFrame, periods: DataFrame, path: str) -> None:
    """Upsert the snapshots of ``periods(period_id)`` into a history table partitioned by period.

    Exactly the partitions of ``periods`` are replaced (dynamic partition
    overwrite, staged and committed by the writer, so readers never see a
    half-written period).  A period without customers gets a row of NULLs in place of its
    old ones, which :func:`read_snapshots` leaves out.
    """
    wanted = periods.select("period_id").distinct()
    kept = snapshots.join(F.broadcast(wanted), "period_id", "left_semi")  # one short row for each reporting period
    empty = wanted.join(snapshots.select("period_id").distinct(), "period_id", "left_anti")
    write_table(kept.unionByName(empty, allowMissingColumns=True), path, mode="overwrite", partition_by=("period_id",))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The history table written by :func:`save_snapshots`."""
    return spark.read.parquet(path).where("frequency is not null")


def segment_shares(snapshots: DataFrame) -> DataFrame:
    """Customers per period, tier and label, and their share of the period's customers."""
    counts = snapshots.groupBy("period_id", "segments", "sub_segments").agg(F.count("track_id").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("period_id"))
    return counts.withColumn("share", F.when(total > 0, F.col("customers") / total))


def migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (label before, label after); ``absent`` where a customer has no row."""
    b = before.where(F.col("track_id").isNotNull()).select("track_id", F.col("sub_segments").alias("_from"))
    a = after.where(F.col("track_id").isNotNull()).select("track_id", F.col("sub_segments").alias("_to"))
    j = b.join(a, "track_id", "full")
    return j.groupBy(
        F.coalesce("_from", F.lit("absent")).alias("from_label"), F.coalesce("_to", F.lit("absent")).alias("to_label")
    ).agg(F.count(F.lit(1)).alias("customers"))
