"""Streaming versions of the RFM reports.

Sources are streaming DataFrames (for example ``spark.readStream`` over a
folder of Parquet files, one file per delivery).  State lives in Spark's
state store under the query's checkpoint, so a restarted query continues
from its last committed batch without reading a line twice; results go to
changelog tables (see :mod:`rfmforge.streaming.sinks`).

* :func:`profile_stream` keeps one mergeable state row per customer (counts,
  decimal sums, first and last times, last time before the period), from
  which the profile follows exactly, late lines included.
* :func:`daily_sales_stream` keeps one row per sale date, splitting lines
  that arrive more than three days after their day closed.
* :func:`feed_ingest_stream` types feed records and routes each to the typed
  table or the quarantine, once.
* :func:`tier_counts_stream` refreshes tier and label counts after every
  batch from the complete state, because cut points move as lines arrive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rfmforge.functions.money import EXACT, beyond_exact, exact_parts, exact_total, plus_beyond, round_to_double
from rfmforge.operators.period import Period
from rfmforge.operators.profile import _latency_telescoped, with_totals
from rfmforge.operators.schema import normalize
from rfmforge.operators.cutpoints import quintile_cutpoints
from rfmforge.operators.scoring import label, score
from rfmforge.operators.summary import tier_label_counts
from rfmforge.sources.feed import typed_feed, with_reason
from rfmforge.streaming.sinks import changelog, latest, write_batch

STATE_COLUMNS = ("_rows_in", "_frequency", "_amt_c", "_amt_d", "_amt_x", "_min_in", "_max_in", "_ord_c", "_ord_d", "_ord_x", "_last_before")


def profile_state(tx: DataFrame, period: Period, keys: Sequence[str] = ("track_id",)) -> DataFrame:
    """Mergeable state of the period's profiles, by default per customer (works on batches and streams)."""
    ts = F.col("tranx_date")
    inside = ts >= period.start_ts()
    base = tx.where(period.upper(ts))
    has_orders = "orders" in tx.columns
    amt_c, amt_d = exact_parts("amount")
    ord_c, ord_d = exact_parts("orders") if has_orders else (F.lit(None).cast("long"), F.lit(None).cast(EXACT))
    return base.groupBy(*keys).agg(
        F.sum(inside.cast("long")).alias("_rows_in"),
        F.count(F.when(inside, F.col("track_id"))).alias("_frequency"),
        F.sum(F.when(inside, amt_c)).alias("_amt_c"),
        F.sum(F.when(inside, amt_d)).alias("_amt_d"),
        F.sum(F.when(inside, beyond_exact("amount"))).alias("_amt_x"),
        F.min(F.when(inside, ts)).alias("_min_in"),
        F.max(F.when(inside, ts)).alias("_max_in"),
        F.sum(F.when(inside, ord_c)).alias("_ord_c"),
        F.sum(F.when(inside, ord_d)).alias("_ord_d"),
        F.sum(F.when(inside, beyond_exact("orders")) if has_orders else F.lit(None).cast("double")).alias("_ord_x"),
        F.max(F.when(~inside, ts)).alias("_last_before"),
    )


def profile_from_state(state: DataFrame, period: Period) -> DataFrame:
    """Customer profiles (without period columns) from state rows."""
    latency = _latency_telescoped(F.col("_rows_in"), F.col("_min_in"), F.col("_max_in"), F.col("_last_before"))
    state = with_totals(state)
    return state.where(F.col("_rows_in") > 0).select(
        "track_id",
        F.col("_frequency").alias("frequency"),
        F.col("_min_in").alias("min_tranx_date"),
        F.col("_max_in").alias("max_tranx_date"),
        F.datediff(period.end_lit(), F.col("_max_in")).alias("recency"),
        F.col("_amount").alias("monetary_value"),
        F.col("_orders").alias("total_orders"),
        latency.alias("total_latency"),
    )


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def profile_stream(
    lines: DataFrame, mapping: Mapping[str, str], period: Period, checkpoint: str, table: str
) -> StreamingQuery:
    """Maintain per-customer profile state over a stream of sales lines.

    Each batch upserts the customers it changed into the changelog ``table``;
    read the current profiles with :func:`current_profiles`.
    """
    state = profile_state(normalize(lines, mapping), period)
    return _start(state, changelog(table), checkpoint)


def current_profiles(spark: SparkSession, table: str, period: Period) -> DataFrame:
    """The profiles as of the last committed batch."""
    return profile_from_state(latest(spark.read.parquet(table), ["track_id"]), period)


def daily_sales_state(lines: DataFrame, close_after_days: int = 3) -> DataFrame:
    """Per sale date: lines on time, lines late and the on-time gross (decimal)."""
    day = F.to_date("tranx_date")
    closes = F.date_add(day, close_after_days + 1).cast("timestamp_ntz")
    on_time = F.col("arrived_at") < closes
    cents, dec = exact_parts("gross_amount")
    return (
        lines.where(F.col("tranx_date").isNotNull())
        .groupBy(day.alias("sale_date"))
        .agg(
            F.sum(on_time.cast("long")).alias("lines_on_time"),
            F.sum(F.when(on_time, cents)).alias("_gross_c"),
            F.sum(F.when(on_time, dec)).alias("_gross_d"),
            F.sum(F.when(on_time, beyond_exact("gross_amount"))).alias("_gross_x"),
            F.sum((~on_time).cast("long")).alias("late_lines"),
            F.max("arrived_at").alias("_newest_arrival"),
        )
    )


def daily_sales_stream(
    lines: DataFrame, checkpoint: str, table: str, closed_table: str | None = None, close_after_days: int = 3
) -> StreamingQuery:
    """Daily sales totals over a stream of sales lines, late lines counted apart.

    ``table`` is the changelog of every day's running totals.  With
    ``closed_table``, each day is also emitted there exactly once, in the first
    batch after which a line has arrived at or past the day's close (midnight
    ``close_after_days + 1`` days after the day starts); its on-time totals are
    final from then on, and later lines only add to ``late_lines``.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        if closed_table is None:
            return
        days = latest(spark.read.parquet(table), ["sale_date"])
        newest = days.agg(F.max("_newest_arrival").alias("_seen"))
        closes = F.date_add("sale_date", close_after_days + 1).cast("timestamp_ntz")
        closed = days.crossJoin(F.broadcast(newest)).where(closes <= F.col("_seen"))  # one-row join
        try:
            earlier = spark.read.parquet(closed_table).where(F.col("batch_id") != batch_id).select("sale_date")
            closed = closed.join(earlier, "sale_date", "left_anti")
        except AnalysisException as e:
            # Nothing emitted yet.  Any other failure must stop the batch, or closed days would be emitted again.
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        out = closed.select(
            "sale_date",
            "lines_on_time",
            plus_beyond(round_to_double(exact_total(F.col("_gross_c"), F.col("_gross_d"))), F.col("_gross_x")).alias("gross_on_time"),
        )
        write_batch(out, closed_table, batch_id)

    return _start(daily_sales_state(lines, close_after_days), write, checkpoint)


def current_daily_sales(spark: SparkSession, table: str) -> DataFrame:
    """Daily totals as of the last committed batch."""
    rows = latest(spark.read.parquet(table), ["sale_date"])
    return rows.select(
        "sale_date",
        "lines_on_time",
        plus_beyond(round_to_double(exact_total(F.col("_gross_c"), F.col("_gross_d"))), F.col("_gross_x")).alias("gross_on_time"),
        "late_lines",
    )


def feed_ingest_stream(feed: DataFrame, checkpoint: str, typed_table: str, quarantine_table: str) -> StreamingQuery:
    """Type each feed record; append good ones to ``typed_table`` and bad ones to ``quarantine_table``."""

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = with_reason(batch)
        raw = F.concat_ws(
            "|", *[F.coalesce(F.col(c), F.lit("")) for c in ("cust_ref", "txn_time", "amount_text", "qty_text")]
        )
        write_batch(typed_feed(checked.where(F.col("reason").isNull())), typed_table, batch_id)
        write_batch(
            checked.where(F.col("reason").isNotNull()).select("record_no", "reason", raw.alias("raw_line")),
            quarantine_table,
            batch_id,
        )

    return _start(feed, route, checkpoint, mode="append")


def ingested(spark: SparkSession, table: str) -> DataFrame:
    """Rows of an ingest table without the batch column."""
    df = spark.read.parquet(table)
    return df.drop("batch_id")


def tier_counts_stream(
    lines: DataFrame, mapping: Mapping[str, str], period: Period, checkpoint: str, counts_table: str
) -> StreamingQuery:
    """Live tier and label counts: after each batch, rescore every customer and store the counts.

    Cut points are global, so a new line can move any customer's score.  The
    query runs in complete mode: each micro-batch carries the current state of
    every customer straight from the state store, which is rescored as a whole.
    """

    def refresh(states: DataFrame, batch_id: int) -> None:
        prof = profile_from_state(states, period).withColumns(
            {"start_date": period.start_lit(), "end_date": period.end_lit()}
        )
        customers = label(score(prof, quintile_cutpoints(prof)))
        write_batch(tier_label_counts(customers), counts_table, batch_id)

    state = profile_state(normalize(lines, mapping), period)
    return _start(state, refresh, checkpoint, mode="complete")


def current_tier_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """Counts written by the newest batch."""
    df = spark.read.parquet(counts_table)
    newest = df.agg(F.max("batch_id").alias("_b"))
    return df.join(newest, df["batch_id"] == newest["_b"]).select("segments", "sub_segments", "customers")
