"""Keep stored customer profiles current as lines arrive, one partition for each arrival date.

A partition holds mergeable state for the customers of its lines: counts, exact
sums, first and last times in the period, last time before it.  Reading folds
the partitions with one grouped aggregate, so late lines simply update their
customers.  Merging a date again overwrites its partition with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators.period import Period
from rfmforge.sources.files import write_table
from rfmforge.streaming.jobs import STATE_COLUMNS, profile_from_state, profile_state

_EARLIEST, _LATEST = ("_min_in",), ("_max_in", "_last_before")


def merge_states(states: DataFrame, keys: Sequence[str] = ("track_id",)) -> DataFrame:
    """Fold state rows of the same ``keys`` into one."""
    folds = {c: F.min if c in _EARLIEST else F.max if c in _LATEST else F.sum for c in STATE_COLUMNS}
    return states.groupBy(*keys).agg(*[fold(c).alias(c) for c, fold in folds.items()])


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_arrivals(tx: DataFrame, arrived: str, period: Period, path: str) -> None:
    """Merge the lines of ``tx`` that arrived after the last stored date, or on it, into the profiles at ``path``.

    Every arrival date is a batch of its own.  The last stored date is merged
    again, since more of its lines may have come in; ``tx`` must hold all of them.
    A run that was stopped leaves complete dates only, and the next one goes on from there.
    """
    day = F.to_date(arrived)
    stored = _stored(tx.sparkSession, path)
    last = None if stored is None else stored.agg(F.max("arrived_on")).first()[0]
    new = tx if last is None else tx.where(day >= F.lit(last))
    states = profile_state(new.withColumn("arrived_on", day), period, keys=("arrived_on", "track_id"))
    write_table(states.hint("rebalance", F.col("arrived_on")), path, partition_by=("arrived_on",))


def stored_profiles(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """The profiles of all lines merged so far, with their period columns."""
    stored = _stored(spark, path)
    if stored is None:
        raise ValueError("nothing merged yet")
    return profile_from_state(merge_states(stored), period).select(
        "track_id", "frequency", "min_tranx_date", "max_tranx_date", "recency", "monetary_value", "total_orders",
        period.start_lit().alias("start_date"), period.end_lit().alias("end_date"), "total_latency",
    )
