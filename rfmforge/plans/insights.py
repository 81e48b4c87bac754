"""Questions a data team asks around the RFM tables.

Each function is a DataFrame transformation: aggregate first (partial
aggregation before any shuffle), then join the aggregated, much smaller
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.functions.money import beyond_exact, exact, plus_beyond
from rfmforge.operators.summary import divide_half_away

TOP_SALT = 64


def register_orphans(lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Customer ids on sales lines that the register does not know (exact text match)."""
    per_id = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("tranx_date").alias("first_sale"),
            F.max("tranx_date").alias("last_sale"),
        )
    )
    known = buyers.select(F.col("buyer_id").alias("customer_id"))
    return per_id.join(known, "customer_id", "left_anti")


def dimension_drift(tx: DataFrame) -> DataFrame:
    """Customers whose rows carry more than one country, customer type or organization."""
    counts = (
        tx.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count_distinct("country").alias("countries"),
            F.count_distinct("customer_type").alias("customer_types"),
            F.count_distinct("organization").alias("organizations"),
        )
    )
    return counts.where((F.col("countries") > 1) | (F.col("customer_types") > 1) | (F.col("organizations") > 1))


def top_per_label(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest spenders per behaviour label (ties by id, in code-point order).

    A label can hold a third of all customers, so ranking is done in two
    levels: within each label and one of ``TOP_SALT`` hash buckets of the id,
    then over the at most ``k * TOP_SALT`` survivors of each label.
    """
    rows = customers.where(F.col("track_id").isNotNull() & F.col("monetary_value").isNotNull()).select(
        "sub_segments", "track_id", "monetary_value"
    )
    order = [F.col("monetary_value").desc(), F.col("track_id").asc()]
    bucket = F.pmod(F.xxhash64("track_id"), F.lit(TOP_SALT))
    local = rows.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("sub_segments", "_b").orderBy(*order))
    )
    survivors = local.where(F.col("_r") <= k)
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("sub_segments").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("sub_segments", F.col("rank").cast("int"), "track_id", "monetary_value")


def label_changes(on_time: DataFrame, final: DataFrame) -> DataFrame:
    """Customers (non-null ids) whose tier or label differs between two customer tables."""
    a = on_time.where(F.col("track_id").isNotNull()).select(
        "track_id", F.col("segments").alias("on_time_segment"), F.col("sub_segments").alias("on_time_label")
    )
    b = final.where(F.col("track_id").isNotNull()).select(
        "track_id", F.col("segments").alias("final_segment"), F.col("sub_segments").alias("final_label")
    )
    j = a.join(b, "track_id", "full")
    same = F.col("on_time_segment").eqNullSafe(F.col("final_segment")) & F.col("on_time_label").eqNullSafe(
        F.col("final_label")
    )
    return j.where(~same).select("track_id", "on_time_segment", "on_time_label", "final_segment", "final_label")


def distinct_buyers_by_category(tx: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows and approximate distinct buyers per product (HyperLogLog++, mergeable and fixed-size)."""
    return tx.groupBy("product").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("track_id", rsd=relative_error).cast("double").alias("approx_buyers"),
    )


def basket_size(profile: DataFrame) -> DataFrame:
    """Quantity and spend per sales line for each profile row."""
    return profile.select(
        "track_id",
        "frequency",
        plus_beyond(
            divide_half_away(exact("total_orders"), F.col("frequency")), F.round(F.try_divide(beyond_exact("total_orders"), "frequency"), 2)
        ).alias("avg_basket_size"),
        plus_beyond(
            divide_half_away(exact("monetary_value"), F.col("frequency")), F.round(F.try_divide(beyond_exact("monetary_value"), "frequency"), 2)
        ).alias("avg_basket_value"),
    )


def register_breakdown(customers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Tiers and labels by the register's home country and customer type.

    The register is joined on the customer id (exact text); unknown customers
    get NULL home values and count as ``unregistered``.
    """
    reg = buyers.select(
        F.col("buyer_id").alias("track_id"),
        F.col("country").alias("home_country"),
        F.col("customer_type").alias("home_type"),
        F.lit(True).alias("_known"),
    )
    j = customers.join(reg, "track_id", "left")
    agg = j.groupBy("segments", "sub_segments", "home_country", "home_type").agg(
        F.count("track_id").alias("customers"),
        F.sum(F.col("monetary_value").try_cast("decimal(38,2)")).alias("_m"),
        F.count(F.when(F.col("_known").isNull(), F.col("track_id"))).alias("unregistered"),
    )
    return agg.select(
        "segments",
        "sub_segments",
        "home_country",
        "home_type",
        "customers",
        F.round("_m", 2).cast("double").alias("total_monetary_value"),
        "unregistered",
    )
