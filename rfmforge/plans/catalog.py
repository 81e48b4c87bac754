"""Ready-made analyses over a folder of Parquet tables.

Every function takes a Spark session and the folder holding the tables
(``purchase_lines.parquet``, ``buyers.parquet`` and so on) and returns a
DataFrame.  They are the standard reports of the project, built from the
library's operators; jobs that write files stage them under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators.cutpoints import approx_quintile_cutpoints, quintile_cutpoints
from rfmforge.operators.gaps import gap_multiset
from rfmforge.operators.period import explicit, in_period
from rfmforge.operators.profile import customer_profile, period_profiles
from rfmforge.operators.schema import normalize
from rfmforge.operators.scoring import score
from rfmforge.operators.summary import basket_by_segment as _basket_by_segment
from rfmforge.operators.summary import score_cells, segment_summary as _segment_summary, tier_label_counts
from rfmforge.functions.ids import repeatable_uid
from rfmforge.plans import insights, ml, periods as P
from rfmforge.plans.requests import request_periods as _request_periods
from rfmforge.plans.requests import run_requests, validate_requests
from rfmforge.plans.rfm import run_rfm_job, segments
from rfmforge.sources.feed import clean_feed, quarantine, typed_feed
from rfmforge.sources.files import read_csv, write_csv
from rfmforge.sources.nested import ORDER_DOCS_MAPPING, flat_orders
from rfmforge.sources.workspace import fresh_folder, materialize

# Sales-line columns and the roles they carry.
LINES_MAPPING = {
    "customer_id": "track_id",
    "tranx_date": "tranx_date",
    "gross_amount": "amount",
    "quantity": "orders",
    "product": "product",
    "country": "country",
    "customer_type": "customer_type",
    "organization": "organization",
}
# The main job's mapping: id, time, money and quantity.
JOB_MAPPING = {"customer_id": "track_id", "tranx_date": "tranx_date", "gross_amount": "amount", "quantity": "orders"}

YEAR_2024 = explicit("2024-01-01", "2024-12-31")
YEAR_2023 = explicit("2023-01-01", "2023-12-31")

PROFILE_COLUMNS = (
    "track_id",
    "frequency",
    "min_tranx_date",
    "max_tranx_date",
    "recency",
    "monetary_value",
    "total_orders",
    "start_date",
    "end_date",
    "total_latency",
)
SCORE_COLUMNS = ("r_score", "f_score", "m_score", "rfm_score", "rfm_score_avg", "final_rfm_score")
CUSTOMER_COLUMNS = PROFILE_COLUMNS + SCORE_COLUMNS + ("segments", "sub_segments")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lines_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines as canonical transactions with all eight roles."""
    return normalize(table(spark, folder, "purchase_lines"), LINES_MAPPING)


def _with_dim(cols: tuple[str, ...], dim: str) -> list[str]:
    return [cols[0], dim, *cols[1:]]


# ---------------------------------------------------------------- inputs


def canonical_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines mapped to the eight roles with their types; rows unchanged."""
    return lines_tx(spark, folder)


def transactions_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of 2024 (end bound at midnight of 31 December) with the period's bounds."""
    return in_period(lines_tx(spark, folder), YEAR_2024)


def dedupe_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with exact repeats removed (NULL equals NULL; text compared exactly).

    Few lines repeat, so a task that looked for repeats in what it has scanned would hold nearly
    all of it.  Lines are dealt out by id first, which leaves each task a small share.
    """
    return table(spark, folder, "purchase_lines").repartition("line_id").distinct()


def feed_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Partner feed records with their text roles read strictly into types."""
    return typed_feed(table(spark, folder, "purchase_feed"))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records failing validation, with the first reason, written to their own table."""
    bad = quarantine(table(spark, folder, "purchase_feed"))
    path = fresh_folder(spark, "feed-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def nested_orders_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Nested shop orders as one flat typed row per order."""
    return flat_orders(table(spark, folder, "order_docs"))


def analysis_period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Every reporting period resolved to concrete dates (trailing ones from the newest sale)."""
    periods = table(spark, folder, "analysis_periods")
    return P.resolve_periods(periods, lines_tx(spark, folder).select("tranx_date"))


# ---------------------------------------------------------------- profiles and gaps


def customer_profile_2024(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per customer with sales in 2024."""
    return customer_profile(lines_tx(spark, folder), YEAR_2024).select(*PROFILE_COLUMNS)


def _profile_by(spark: SparkSession, folder: str, dim: str) -> DataFrame:
    return customer_profile(lines_tx(spark, folder), YEAR_2024, (dim,)).select(*_with_dim(PROFILE_COLUMNS, dim))


def profile_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """2024 profiles per customer and product; gaps run within the product."""
    return _profile_by(spark, folder, "product")


def profile_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """2024 profiles per customer and sale country; gaps run per customer."""
    return _profile_by(spark, folder, "country")


def profile_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """2024 profiles per customer and customer type; gaps run per customer."""
    return _profile_by(spark, folder, "customer_type")


def profile_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """2024 profiles per customer and organization; gaps run within the organization."""
    return _profile_by(spark, folder, "organization")


def purchase_gaps_all(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the customer's previous sale, for every sales line."""
    return gap_multiset(lines_tx(spark, folder))


def purchase_gaps_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the customer's previous sale in the same product."""
    return gap_multiset(lines_tx(spark, folder), ("product",))


def purchase_gaps_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the customer's previous sale in the same organization."""
    return gap_multiset(lines_tx(spark, folder), ("organization",))


def basket_size(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and spend per sales line for each 2024 customer."""
    return insights.basket_size(customer_profile(lines_tx(spark, folder), YEAR_2024))


def customer_uid_repeatable(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable id per 2024 profile row, from the customer and the period."""
    prof = customer_profile(lines_tx(spark, folder), YEAR_2024)
    return prof.select("track_id", "start_date", "end_date", repeatable_uid("track_id", "start_date", "end_date").alias("uid"))


# ---------------------------------------------------------------- cuts and scores


def _profile_2024(spark: SparkSession, folder: str) -> DataFrame:
    # Read by several cut aggregates: computed once.
    return materialize(customer_profile(lines_tx(spark, folder), YEAR_2024))


def quintile_cutpoints_2024(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quintile cuts of recency, frequency and spend over 2024 profiles."""
    return quintile_cutpoints(_profile_2024(spark, folder))


def quintile_cutpoints_approx_2024(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quintile cuts (rank error at most 0.1% of customers) over 2024 profiles."""
    return approx_quintile_cutpoints(_profile_2024(spark, folder))


_RFM_SCORE_COLUMNS = ("track_id", "recency", "frequency", "monetary_value") + SCORE_COLUMNS


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """2024 profiles scored 1 to 5 against the global exact cuts."""
    prof = _profile_2024(spark, folder)
    return score(prof, quintile_cutpoints(prof)).select(*_RFM_SCORE_COLUMNS)


def rfm_scores_approx(spark: SparkSession, folder: str) -> DataFrame:
    """2024 profiles scored against approximate cuts."""
    prof = _profile_2024(spark, folder)
    return score(prof, approx_quintile_cutpoints(prof)).select(*_RFM_SCORE_COLUMNS)


def rfm_scores_by_cell_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per score cell under approximate cuts."""
    prof = _profile_2024(spark, folder)
    scored = score(prof, approx_quintile_cutpoints(prof))
    cells = scored.groupBy("r_score", "f_score", "m_score").agg(F.count("track_id").alias("customers"))
    return cells.where("customers > 0")  # rows without a customer id may stand alone in a cell


def _segments_2024(spark: SparkSession, folder: str) -> DataFrame:
    customers, _ = segments(lines_tx(spark, folder), YEAR_2024, dims=())
    return customers


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 customer table: profile, scores, tier and label."""
    return _segments_2024(spark, folder).select(*CUSTOMER_COLUMNS)


def _segments_by(spark: SparkSession, folder: str, dim: str, period=YEAR_2024) -> DataFrame:
    customers, _ = segments(lines_tx(spark, folder), period, dims=(dim,))
    return customers


def customer_segments_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 2023 customer table per customer and product, with cuts shared by all products."""
    return _segments_by(spark, folder, "product", YEAR_2023).select(*_with_dim(CUSTOMER_COLUMNS, "product"))


def customer_segments_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 customer table after exact repeats of sales lines are removed."""
    tx = normalize(dedupe_purchase_lines(spark, folder), LINES_MAPPING)
    customers, _ = segments(tx, YEAR_2024, dims=())
    return customers.select(
        "track_id", "frequency", "recency", "monetary_value", "total_orders", "total_latency",
        "r_score", "f_score", "m_score", "rfm_score", "segments", "sub_segments",
    )


def value_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per 2024 tier and label."""
    return tier_label_counts(_segments_2024(spark, folder))


def cutpoints_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Exact cuts for every reporting period, in one plan."""
    tx = lines_tx(spark, folder)
    periods = materialize(P.resolve_periods(table(spark, folder, "analysis_periods"), tx), "periods")
    prof = materialize(period_profiles(tx, periods))
    return quintile_cutpoints(prof, ["period_id"], skeleton=periods)


# ---------------------------------------------------------------- summaries

_SUMMARY_DIM_COLUMNS = (
    "total_customers",
    "min_monetary_value",
    "max_monetary_value",
    "avg_monetary_value",
    "total_recency",
    "total_frequency",
    "total_monetary_value",
    "total_latency",
    "avg_latency",
    "total_orders",
)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 segment summary: counts, ranges, means and totals per tier and label."""
    return _segment_summary(_segments_2024(spark, folder))


def segment_summary_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 2023 segment summary per product; a customer counts once per product bought."""
    summary = _segment_summary(_segments_by(spark, folder, "product", YEAR_2023), ("product",))
    return summary.select(
        "segments", "sub_segments", "product", "total_customers", "monetary_value_range", "range_of_recency",
        "range_of_frequency", "min_monetary_value", "max_monetary_value", "avg_monetary_value", "r_score",
        "f_score", "m_score", "final_rfm_score", "date_range", "total_recency", "total_frequency",
        "total_monetary_value", "total_latency", "avg_latency", "total_orders",
    )


def _summary_by(spark: SparkSession, folder: str, dim: str) -> DataFrame:
    summary = _segment_summary(_segments_by(spark, folder, dim), (dim,))
    return summary.select("segments", "sub_segments", dim, *_SUMMARY_DIM_COLUMNS)


def segment_summary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 summary at customer and country grain, per sale country."""
    return _summary_by(spark, folder, "country")


def segment_summary_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 summary at customer and customer-type grain, per customer type."""
    return _summary_by(spark, folder, "customer_type")


def segment_summary_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 summary at customer and organization grain, per organization."""
    return _summary_by(spark, folder, "organization")


def segment_summary_all_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 summary keyed by tier, label and all four dimensions."""
    dims = ("product", "country", "customer_type", "organization")
    customers, _ = segments(lines_tx(spark, folder), YEAR_2024, dims=dims)
    return _segment_summary(customers, dims)


def score_cell_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and totals of 2024 customers per score cell."""
    cells = score_cells(_segments_2024(spark, folder))
    return cells.select(
        "r_score", "f_score", "m_score", "segments", "sub_segments", "rfm_score_avg", "start_date", "end_date",
        "total_customers", "total_recency", "total_frequency", "total_monetary_value", "total_orders",
    )


def score_cell_rollup_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and totals per score cell and product, for 2023."""
    cells = score_cells(_segments_by(spark, folder, "product", YEAR_2023), ("product",))
    return cells.select(
        "r_score", "f_score", "m_score", "product", "segments", "sub_segments", "rfm_score_avg", "start_date",
        "end_date", "total_customers", "total_recency", "total_frequency", "total_monetary_value", "total_orders",
    )


def segment_summary_by_register(spark: SparkSession, folder: str) -> DataFrame:
    """2024 tiers and labels by the register's home country and customer type."""
    return insights.register_breakdown(_segments_2024(spark, folder), table(spark, folder, "buyers"))


def basket_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and quantity per sales line for each 2024 tier and label."""
    return _basket_by_segment(_segments_2024(spark, folder))


def top_spenders_per_label(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-spending 2024 customers of each behaviour label."""
    return insights.top_per_label(_segments_2024(spark, folder), 10)


# ---------------------------------------------------------------- data checks


def register_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on sales lines that the customer register does not know."""
    return insights.register_orphans(table(spark, folder, "purchase_lines"), table(spark, folder, "buyers"))


def dimension_drift_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose 2024 rows carry several countries, customer types or organizations."""
    return insights.dimension_drift(in_period(lines_tx(spark, folder), YEAR_2024))


def approx_distinct_buyers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct buyers per product in 2024."""
    return insights.distinct_buyers_by_category(in_period(lines_tx(spark, folder), YEAR_2024))


def late_arrival_impact(spark: SparkSession, folder: str) -> DataFrame:
    """2024 customers whose tier or label changes once lines that arrived after year end count."""
    lines = table(spark, folder, "purchase_lines")
    on_time_lines = lines.where(F.col("arrived_at") < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    on_time, _ = segments(normalize(on_time_lines, JOB_MAPPING), YEAR_2024, dims=())
    final, _ = segments(normalize(lines, JOB_MAPPING), YEAR_2024, dims=())
    return insights.label_changes(on_time, final)


def rfm_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One 2024 customer table over sales lines, the clean feed and the shop orders together."""
    cols = ["track_id", "tranx_date", "amount", "orders"]
    lines = lines_tx(spark, folder).select(*cols)
    feed = clean_feed(table(spark, folder, "purchase_feed")).select(*cols)
    shop = flat_orders(table(spark, folder, "order_docs")).select(*cols)
    customers, _ = segments(lines.unionByName(feed).unionByName(shop), YEAR_2024, dims=())
    return customers.select(
        "track_id", "frequency", "recency", "monetary_value", "total_orders", "total_latency",
        "rfm_score", "segments", "sub_segments",
    )


# ---------------------------------------------------------------- periods


def _snapshot_columns(customers: DataFrame) -> DataFrame:
    return customers.select(
        "period_id", "track_id", "frequency", "recency", "monetary_value", "total_latency",
        "rfm_score", "segments", "sub_segments",
    )


def _periods_and_snapshots(spark: SparkSession, folder: str, names: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    tx = lines_tx(spark, folder).select("track_id", "tranx_date", "amount", "orders")
    periods = table(spark, folder, "analysis_periods")
    if names is not None:
        periods = periods.where(F.col("period_name").isin(*names))
    resolved = materialize(P.resolve_periods(periods, tx), "periods")
    customers, _ = P.period_segments(tx, resolved)
    return resolved, _snapshot_columns(customers)


def _snapshots(spark: SparkSession, folder: str, names: tuple[str, ...] | None = None) -> DataFrame:
    return _periods_and_snapshots(spark, folder, names)[1]


def period_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Tiers and labels per reporting period, upserted into a history table keyed by period."""
    path = fresh_folder(spark, "period-snapshots")
    periods, snapshots = _periods_and_snapshots(spark, folder)
    P.save_snapshots(materialize(snapshots, "snapshots"), periods, path)
    return P.read_snapshots(spark, path).select(
        F.col("period_id").cast("long"), "track_id", "frequency", "recency", "monetary_value", "total_latency",
        "rfm_score", "segments", "sub_segments",
    )


def segment_counts_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and their share per reporting period, tier and label."""
    return P.segment_shares(_snapshots(spark, folder))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How customers moved between labels from the second to the third quarter of 2024."""
    snaps = materialize(_snapshots(spark, folder, ("quarter 2024-Q2", "quarter 2024-Q3")))
    periods = table(spark, folder, "analysis_periods")
    ids = {r["period_name"]: r["period_id"] for r in periods.where(
        F.col("period_name").isin("quarter 2024-Q2", "quarter 2024-Q3")).select("period_name", "period_id").collect()}
    before = snaps.where(F.col("period_id") == F.lit(ids.get("quarter 2024-Q2")))
    after = snaps.where(F.col("period_id") == F.lit(ids.get("quarter 2024-Q3")))
    return P.migration(before, after)


def rolling_trailing_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Tier counts of a trailing 90-day RFM at every month end of 2024."""
    tx = lines_tx(spark, folder).select("track_id", "tranx_date", "amount", "orders")
    periods = P.trailing_at(spark, P.month_ends(2024), 90)
    customers, _ = P.period_segments(tx, periods)
    counts = customers.groupBy("period_id", "segments").agg(F.count("track_id").alias("customers"))
    return counts.join(periods.select("period_id", F.col("end_date").alias("as_of")), "period_id").select(
        "as_of", "segments", "customers"
    )


# ---------------------------------------------------------------- jobs


def _job_outputs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_folder(spark, name)
    return f"{root}/customers", f"{root}/summary"


_JOB_COLUMNS = ("uid",) + CUSTOMER_COLUMNS


def rfm_job_explicit_period(spark: SparkSession, folder: str) -> DataFrame:
    """The main job for 2024: customer table and segment summary written as CSV."""
    customers_path, summary_path = _job_outputs(spark, "rfm-job")
    result = run_rfm_job(
        spark, f"{folder.rstrip('/')}/purchase_lines.parquet", JOB_MAPPING, customers_path, summary_path,
        start="2024-01-01", end="2024-12-31",
    )
    return result.customers.select(*_JOB_COLUMNS)


def rfm_job_timed_period(spark: SparkSession, folder: str) -> DataFrame:
    """The main job from the morning of 1 July 2024 to noon of the year's last day."""
    customers_path, summary_path = _job_outputs(spark, "rfm-job-timed")
    result = run_rfm_job(
        spark, f"{folder.rstrip('/')}/purchase_lines.parquet", JOB_MAPPING, customers_path, summary_path,
        start="2024-07-01 06:00:00", end="2024-12-31 12:00:00",
    )
    return result.customers.select(*[c for c in CUSTOMER_COLUMNS if c not in ("start_date", "end_date")])


def rfm_job_trailing_days(spark: SparkSession, folder: str) -> DataFrame:
    """The main job over the 90 days up to the newest sale, whole end day counted."""
    customers_path, summary_path = _job_outputs(spark, "rfm-job-trailing")
    result = run_rfm_job(
        spark, f"{folder.rstrip('/')}/purchase_lines.parquet", JOB_MAPPING, customers_path, summary_path, days=90
    )
    return result.customers.select(*_JOB_COLUMNS)


def rfm_job_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The main job for 2023 with product mapped: tables per customer and product."""
    customers_path, summary_path = _job_outputs(spark, "rfm-job-product")
    mapping = {**JOB_MAPPING, "product": "product"}
    result = run_rfm_job(
        spark, f"{folder.rstrip('/')}/purchase_lines.parquet", mapping, customers_path, summary_path,
        start="2023-01-01", end="2023-12-31",
    )
    return result.customers.select("uid", *_with_dim(CUSTOMER_COLUMNS, "product"))


def rfm_job_all_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The main job for 2024 with all four dimensions as keys of both outputs."""
    customers_path, summary_path = _job_outputs(spark, "rfm-job-dims")
    result = run_rfm_job(
        spark, f"{folder.rstrip('/')}/purchase_lines.parquet", LINES_MAPPING, customers_path, summary_path,
        start="2024-01-01", end="2024-12-31",
    )
    return result.customers


def rfm_job_text_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The main job over the partner feed for the first half of 2024, bad records quarantined."""
    feed = table(spark, folder, "purchase_feed")
    root = fresh_folder(spark, "rfm-job-feed")
    quarantine(feed).write.mode("overwrite").parquet(f"{root}/quarantine")
    good = clean_feed(feed).select("track_id", "tranx_date", "amount", "orders")
    identity = {c: c for c in good.columns}
    result = run_rfm_job(
        spark, good, identity, f"{root}/customers", f"{root}/summary", start="2024-01-01", end="2024-06-30"
    )
    return result.customers.select(
        "track_id", "frequency", "recency", "monetary_value", "total_orders",
        "r_score", "f_score", "m_score", "rfm_score", "segments", "sub_segments",
    )


def rfm_job_nested_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The main job over nested shop orders, July 2023 to June 2024."""
    customers_path, summary_path = _job_outputs(spark, "rfm-job-nested")
    mapping = {k: v for k, v in ORDER_DOCS_MAPPING.items() if v in ("track_id", "tranx_date", "amount", "orders")}
    result = run_rfm_job(
        spark, f"{folder.rstrip('/')}/order_docs.parquet", mapping, customers_path, summary_path,
        start="2023-07-01", end="2024-06-30",
    )
    return result.customers.select(
        "track_id", "frequency", "recency", "monetary_value", "total_orders", "total_latency",
        "r_score", "f_score", "m_score", "rfm_score", "segments", "sub_segments",
    )


def rfm_job_orders_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Tier and label of each buying customer of the shared orders table (1995-01-01 to 2001-08-01)."""
    tx = normalize(table(spark, folder, "orders"), {"o_custkey": "track_id", "o_orderdate": "tranx_date", "o_totalprice": "amount"})
    customers, _ = segments(tx, explicit("1995-01-01", "2001-08-01"))
    return customers.select(
        "track_id", "frequency", "recency", "monetary_value", "total_latency", "r_score", "f_score", "m_score",
        "rfm_score", "final_rfm_score", "segments", "sub_segments",
    )


def rfm_job_lines_view(spark: SparkSession, folder: str) -> DataFrame:
    """RFM by part type over order lines joined to their order and part."""
    li = table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice", "l_quantity")
    orders = table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    part = table(spark, folder, "part").select("p_partkey", "p_type")
    view = li.join(orders, li.l_orderkey == orders.o_orderkey).join(part, li.l_partkey == part.p_partkey, "left")
    tx = normalize(
        view,
        {"o_custkey": "track_id", "o_orderdate": "tranx_date", "l_extendedprice": "amount", "l_quantity": "orders", "p_type": "product"},
    )
    customers, _ = segments(tx, explicit("1995-01-01", "2001-08-01"), dims=("product",))
    return customers.select(
        "track_id", "product", "frequency", "recency", "monetary_value", "total_orders", "total_latency",
        "rfm_score", "segments", "sub_segments",
    )


def rfm_job_event_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """RFM over purchase events, 2024-01-01 to 2024-01-30 with the whole end day."""
    events = table(spark, folder, "events").where(F.col("event_type") == "purchase")
    tx = normalize(events, {"user_id": "track_id", "ts": "tranx_date", "value": "amount"})
    customers, _ = segments(tx, explicit("2024-01-01", "2024-01-30", whole_end_day=True))
    return customers.select(
        "track_id", "frequency", "recency", "monetary_value", "total_latency", "rfm_score", "segments", "sub_segments"
    )


def customer_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 customer table written to CSV with a header and read back."""
    customers = customer_segments(spark, folder)
    path = fresh_folder(spark, "customer-csv")
    write_csv(customers, path, mode="overwrite")
    return read_csv(spark, path, customers.schema)


# ---------------------------------------------------------------- requests


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: table(spark, folder, name) for name in ("purchase_lines", "purchase_feed", "order_docs")}


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each submitted request with the first failing check of its mapping and period."""
    sources = _sources(spark, folder)
    schemas = {name: df.schema for name, df in sources.items()}
    return validate_requests(table(spark, folder, "rfm_requests"), schemas).select("request_id", "error")


def request_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The concrete period of each valid request."""
    sources = _sources(spark, folder)
    validated = validate_requests(table(spark, folder, "rfm_requests"), {n: d.schema for n, d in sources.items()})
    return _request_periods(spark, validated, sources)


def rfm_job_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid request into its own folders and report each outcome."""
    sources = _sources(spark, folder)
    validated = validate_requests(table(spark, folder, "rfm_requests"), {n: d.schema for n, d in sources.items()})
    return run_requests(spark, validated, sources, fresh_folder(spark, "rfm-requests"))


# ---------------------------------------------------------------- models


def rfm_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """2024 customers grouped into five clusters by recency, frequency and spend."""
    return ml.kmeans_clusters(_profile_2024(spark, folder))


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability of each labelled customer from its history before the label date."""
    return ml.churn_propensity(lines_tx(spark, folder), table(spark, folder, "retention_labels"))
