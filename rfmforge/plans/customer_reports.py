"""Ready-made reports and jobs about how customers develop, over a folder of Parquet tables.

Like those in :mod:`rfmforge.plans.catalog`, each takes a Spark session and the
folder, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators.period import explicit, in_period
from rfmforge.operators.schema import normalize
from rfmforge.operators.summary import segment_summary
from rfmforge.plans import closing, controls, customer_history, fixed_scale, label_use
from rfmforge.plans.catalog import JOB_MAPPING, YEAR_2023, YEAR_2024, lines_tx, table
from rfmforge.plans.period_outputs import PeriodOutputs
from rfmforge.plans.periods import month_ends
from rfmforge.plans.rfm import segments
from rfmforge.sources.files import write_csv
from rfmforge.sources.workspace import fresh_folder, materialize


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return normalize(table(spark, folder, "purchase_lines"), JOB_MAPPING)


def year_to_date_close(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve year-to-date closings of 2024: published on the lines in by each month end, then again on all lines."""
    tx = normalize(table(spark, folder, "purchase_lines"), JOB_MAPPING, keep=("arrived_at",))
    periods = [explicit("2024-01-01", end) for end in month_ends(2024)]
    outputs = PeriodOutputs(spark, fresh_folder(spark, "year-to-date"))
    closing.close_periods(outputs, tx, periods, arrived="arrived_at")
    customers, summary = closing.close_periods(outputs, tx, periods)
    return closing.published_summary(outputs, customers.schema, summary.schema)


def campaign_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Contact lists of active 2024 customers by label, each with a tenth held back as control group."""
    customers, _ = segments(_sales(spark, folder), YEAR_2024)
    lists = materialize(label_use.campaign_lists(customers, table(spark, folder, "buyers")), "campaign-lists")
    root = fresh_folder(spark, "campaign")
    label_use.write_campaigns(lists, f"{root}/contacts", f"{root}/control")
    return lists


def customer_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals of quarters from 2022 to 2024 in which customers kept their label."""
    return customer_history.label_history(customer_history.quarter_labels(_sales(spark, folder), 2022, 2024))


def sales_by_earlier_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each quarter's sales by the label that the buyers had before it."""
    tx = _sales(spark, folder)
    return customer_history.sales_by_earlier_label(tx, customer_history.quarter_labels(tx, 2022, 2024))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of customers and how many buy again in each later month."""
    return customer_history.cohort_retention(_sales(spark, folder))


def overdue_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who have been silent for longer than ever before."""
    return customer_history.overdue_customers(_sales(spark, folder))


def label_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the customers of each 2024 label buy, by product category."""
    tx = lines_tx(spark, folder)
    customers, _ = segments(tx, YEAR_2024, dims=())
    return label_use.category_mix(in_period(tx, YEAR_2024), customers)


def churn_rate_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers judged lost after 1 October 2024, by their label over the year before."""
    year = explicit("2023-10-01", "2024-09-30", whole_end_day=True)
    customers, _ = segments(_sales(spark, folder), year)
    outcomes = table(spark, folder, "retention_labels").where(F.col("as_of") == F.lit(dt.date(2024, 10, 1)))
    return label_use.churn_rates(customers, outcomes)


def line_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every sales line in the 2024 job; fails if the customer table misses any."""
    tx = _sales(spark, folder)
    customers, _ = segments(tx, YEAR_2024)
    return controls.account_for_lines(tx, YEAR_2024, customers)


def customer_id_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spellings of every customer id over all sales sources, and the registered id behind them."""
    sources = {
        "lines": table(spark, folder, "purchase_lines").select(F.col("customer_id").alias("spelling")),
        "records": table(spark, folder, "purchase_feed").select(F.col("cust_ref").alias("spelling")),
        "orders": table(spark, folder, "order_docs").select(F.col("buyer.buyer_id").alias("spelling")),
    }
    return controls.id_spellings(sources, table(spark, folder, "buyers"))


def fixed_scale_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customers of 2024 scored against the cut points of 2023, written as CSV with their summary."""
    tx, root = _sales(spark, folder), fresh_folder(spark, "fixed-scale")
    fixed_scale.store_scale(tx, YEAR_2023, f"{root}/cuts-2023")
    customers = materialize(fixed_scale.customers_on_scale(tx, YEAR_2024, f"{root}/cuts-2023"), "fixed-scale-customers")
    write_csv(customers, f"{root}/customers")
    write_csv(segment_summary(customers), f"{root}/summary")
    return customers.select(
        "track_id", "frequency", "recency", "monetary_value", "total_orders", "total_latency", "r_score", "f_score", "m_score",
        "rfm_score", "final_rfm_score", "segments", "sub_segments",
    )
