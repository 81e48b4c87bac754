"""Questions about customers over time: cohorts, silence, labels through the quarters.

Lines are first reduced to one row per customer and day, month or quarter, so a
customer holding a large share of all lines counts like any other afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.functions.money import merged_sums, partial_sums, rounded_sum
from rfmforge.plans.periods import period_segments
from rfmforge.sources.workspace import materialize


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, and how many of them buy in each month from then on.

    Every cohort has a row for each month up to the newest sale's, also where
    nobody bought.  Rows without an id or a time are left out.
    """
    timed = tx.where("track_id is not null and tranx_date is not null")
    monthly = timed.groupBy("track_id", F.trunc("tranx_date", "month").alias("month")).agg(*partial_sums("amount", "gross"))
    first = F.min("month").over(Window.partitionBy("track_id"))
    since = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).alias("months_since")
    active = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(
        F.count("*").alias("active_customers"), F.max("month").alias("month"), *merged_sums("gross")
    )
    active = materialize(active, "cohort-months")
    newest = active.agg(F.max("month").alias("newest"))
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    months = F.sequence(F.lit(0), _month_number(F.col("newest")) - _month_number(F.col("cohort_month")))
    grid = sizes.crossJoin(F.broadcast(newest)).select("cohort_month", "cohort_size", F.explode(months).alias("months_since"))
    customers = F.coalesce("active_customers", F.lit(0).cast("long"))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", customers.alias("active_customers"),
        (customers / F.col("cohort_size")).alias("retention"), F.coalesce(rounded_sum("gross"), F.lit(0.0)).alias("gross"),
    )


def overdue_customers(tx: DataFrame) -> DataFrame:
    """Customers silent for longer, up to the newest sale of all, than ever between two of their purchase days."""
    day = F.to_date("tranx_date")
    days = materialize(tx.where("tranx_date is not null").select("track_id", day.alias("day")).distinct(), "purchase-days")
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("track_id").orderBy("day")))
    customers = (
        days.where("track_id is not null")
        .withColumn("gap", gap)
        .groupBy("track_id")
        .agg(F.count("*").alias("purchase_days"), F.max("gap").alias("longest_gap"), F.avg("gap").alias("mean_gap"), F.max("day").alias("last"))
    )
    newest = days.agg(F.max("day").alias("newest"))
    silent = customers.crossJoin(F.broadcast(newest)).withColumn("days_silent", F.datediff("newest", "last"))
    return silent.where("days_silent > longest_gap").select("track_id", "purchase_days", "longest_gap", "mean_gap", "days_silent")


def quarter_labels(tx: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``quarter_start, quarter_end, track_id, sub_segments``: labels of every customer in each quarter with its own cuts."""
    starts = [dt.date(year, month, 1) for year in range(first_year, last_year + 1) for month in (1, 4, 7, 10)]
    ends = [start - dt.timedelta(days=1) for start in [*starts[1:], dt.date(last_year + 1, 1, 1)]]
    rows = [(i, start, end, True) for i, (start, end) in enumerate(zip(starts, ends, strict=True))]
    quarters = tx.sparkSession.createDataFrame(rows, "period_id long, start_date date, end_date date, whole_end_day boolean")
    customers, _ = period_segments(tx, quarters)
    return customers.where("track_id is not null").select(
        F.col("start_date").alias("quarter_start"), F.col("end_date").alias("quarter_end"), "track_id", "sub_segments"
    )


def label_history(labels: DataFrame) -> DataFrame:
    """Intervals of consecutive quarters in which a customer keeps its label, from :func:`quarter_labels`.

    A customer has one row for each quarter at most, so its history is short.
    """
    by_time = Window.partitionBy("track_id").orderBy("quarter_start")
    follows = F.date_add(F.lag("quarter_end").over(by_time), 1) == F.col("quarter_start")
    goes_on = follows & (F.lag("sub_segments").over(by_time) == F.col("sub_segments"))
    runs = labels.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("begins").over(by_time))
    intervals = runs.groupBy("track_id", "run", "sub_segments").agg(
        F.min("quarter_start").alias("valid_from"), F.max("quarter_end").alias("valid_to"), F.count("*").cast("int").alias("quarters")
    )
    previous = F.lag("sub_segments").over(Window.partitionBy("track_id").orderBy("valid_from"))
    return intervals.select("track_id", "valid_from", "valid_to", "sub_segments", "quarters", previous.alias("previous_label"))


def sales_by_earlier_label(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Each quarter's sales by the latest label that the buyer had in an earlier quarter, ``absent`` without one."""
    timed = tx.where("track_id is not null and tranx_date is not null")
    bought = timed.groupBy("track_id", F.trunc("tranx_date", "quarter").alias("quarter_start")).agg(
        F.count("*").alias("lines"), *partial_sums("amount", "gross")
    )
    before = Window.partitionBy("track_id").orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.last("sub_segments", ignorenulls=True).over(before), F.lit("absent"))
    known = bought.join(labels.select("track_id", "quarter_start", "sub_segments"), ["track_id", "quarter_start"], "full")
    totals = (
        known.withColumn("earlier_label", earlier)
        .where("lines is not null")
        .groupBy("quarter_start", "earlier_label")
        .agg(F.count("*").alias("customers"), F.sum("lines").alias("lines"), *merged_sums("gross"))
    )
    return totals.select("quarter_start", "earlier_label", "customers", "lines", F.coalesce(rounded_sum("gross"), F.lit(0.0)).alias("gross"))
