"""Year-to-date closing: customer tables of periods with one start and many ends, published together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rfmforge.operators.period import Period, explicit
from rfmforge.operators.profile import finished_profiles
from rfmforge.operators.summary import segment_summary
from rfmforge.plans.incremental import merge_states
from rfmforge.plans.period_outputs import PeriodOutputs
from rfmforge.plans.periods import profile_segments
from rfmforge.sources.workspace import materialize
from rfmforge.streaming.jobs import profile_state


def to_date_profiles(tx: DataFrame, periods: Sequence[Period], arrived: str | None = None) -> DataFrame:
    """Profiles of every period, keyed by its place in ``periods`` as ``period_id``.

    The periods share their start and come in the order of their ends, which are
    bounds at midnight.  So a line that counts in one of them counts in all later ones: lines are summed up per customer
    and first period that has them, and only those sums are repeated for later periods.  With
    ``arrived``, a line counts only where it had arrived by the end date.
    """
    start, ends = periods[0].start, [p.end for p in periods]
    if ends != sorted(ends) or any(p != explicit(start, p.end) for p in periods):
        raise ValueError("periods must share their start and be in the order of their end dates")
    day = F.to_date("tranx_date")
    counts_from = F.when(F.col("tranx_date") == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
    if arrived:
        counts_from = F.greatest(counts_from, F.to_date(arrived))
    first = sum((F.when(counts_from > F.lit(end), 1).otherwise(0) for end in ends), F.lit(0))
    tx = tx.where("tranx_date is not null").withColumn("first", first).where(F.col("first") < len(ends))
    states = profile_state(tx, periods[-1], keys=("first", "track_id"))
    repeated = states.withColumn("period_id", F.explode(F.sequence("first", F.lit(len(ends) - 1))))
    end = F.element_at(F.array(*[F.lit(e) for e in ends]), F.col("period_id") + 1)
    return finished_profiles(merge_states(repeated, ("period_id", "track_id")), ("period_id", "track_id"), F.lit(start), end)


def close_periods(outputs: PeriodOutputs, tx: DataFrame, periods: Sequence[Period], arrived: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish customer table and segment summary of every period, each with its own cuts, in place of earlier ones.

    Returns both as they were published.
    """
    ids = tx.sparkSession.createDataFrame([(i,) for i in range(len(periods))], "period_id int")
    customers, _ = profile_segments(materialize(to_date_profiles(tx, periods, arrived)), ids)
    customers = materialize(customers, "closing-customers")
    summary = segment_summary(customers, ("period_id", "start_date", "end_date"))
    outputs.replace_all(periods, customers, summary)
    return customers.drop("period_id"), summary.drop("period_id")


def published_summary(outputs: PeriodOutputs, customers_schema: StructType, summary_schema: StructType) -> DataFrame:
    """The published segment summaries, with the number of rows that each segment has in the published customer tables."""
    keys = ["start_date", "end_date", "segments", "sub_segments"]
    rows = outputs.customers(customers_schema).groupBy(*keys).agg(F.count("*").alias("customer_rows"))
    totals = ["total_customers", "total_frequency", "total_monetary_value", "total_latency", "total_orders"]
    return outputs.summary(summary_schema).join(rows, keys, "left").select(*keys, *totals, "customer_rows")
