"""What behaviour labels are used for: campaigns, buying habits, and whether they foretell churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.functions.money import merged_sums, partial_sums, rounded_sum
from rfmforge.sources.workspace import materialize

#: Parts into which a label's customers are dealt to find its control group.
PARTS = 4096


def campaign_lists(customers: DataFrame, buyers: DataFrame, one_in: int = 10) -> DataFrame:
    """Customers with an active account, and whether they belong to their label's control group.

    The control group of n customers has exactly ``n // one_in``: those whose
    ids have the smallest hashes, so that it is the same in every run and
    does not depend on what anybody bought.  Ids are counted by the first bits of
    their hashes, and only the part in which the group ends is ranked; no task
    sorts a whole label.
    """
    active = buyers.where(F.col("status") == "active").select(F.col("buyer_id").alias("track_id")).distinct()
    listed = customers.join(active, "track_id").select("track_id", "segments", "sub_segments", "monetary_value")
    draw = F.xxhash64("track_id", F.lit("control group"))
    listed = materialize(listed.withColumn("draw", draw).withColumn("part", F.pmod("draw", F.lit(PARTS))), "campaign-customers")
    counts = listed.groupBy("sub_segments", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("sub_segments")
    up_to = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.floor(F.sum("n").over(whole) / one_in) - (F.sum("n").over(up_to) - F.col("n"))
    parts = counts.select("sub_segments", "part", "n", wanted.alias("wanted"))  # at most PARTS rows for each label
    placed = listed.join(F.broadcast(parts), ["sub_segments", "part"])
    split = placed.where("wanted > 0 and wanted < n")
    rank = F.row_number().over(Window.partitionBy("sub_segments", "part").orderBy("draw", "track_id"))
    split = split.withColumn("in_control", rank <= F.col("wanted"))
    whole_parts = placed.where("not (wanted > 0 and wanted < n)").withColumn("in_control", F.col("wanted") >= F.col("n"))
    return whole_parts.unionByName(split).select("track_id", "segments", "sub_segments", "monetary_value", "in_control")


def write_campaigns(lists: DataFrame, contacts_path: str, control_path: str) -> None:
    """One folder of contacts for each label, and a table of all control groups."""
    lists.where("not in_control").drop("in_control").write.partitionBy("sub_segments").parquet(contacts_path)
    lists.where("in_control").drop("in_control").write.parquet(control_path)


def category_mix(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and spend of each label by product, with the product's share against its share over all labels.

    ``tx`` holds the lines of the period that ``customers`` was made for.  They
    are reduced to one row per customer and product before they are joined.
    """
    bought = tx.groupBy("track_id", "product").agg(F.count("*").alias("lines"), *partial_sums("amount", "gross"))
    labels = customers.select(F.col("track_id").alias("_id"), "sub_segments")
    mix = bought.join(labels, F.col("track_id").eqNullSafe(F.col("_id"))).groupBy("sub_segments", "product").agg(
        F.count("track_id").alias("customers"), F.sum("lines").alias("lines"), *merged_sums("gross")
    )
    mix = materialize(mix, "label-categories")
    everything = mix.agg(F.sum("lines").alias("all_lines"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("sub_segments"))
    usual = F.sum("lines").over(Window.partitionBy("product")) / F.col("all_lines")
    return mix.crossJoin(F.broadcast(everything)).select(
        "sub_segments", "product", "customers", "lines", rounded_sum("gross").alias("gross"), share.alias("line_share"), (share / usual).alias("affinity")
    )


def churn_rates(customers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of the customers in ``outcomes(customer_id, churned)`` who were lost, by the label they had; ``absent`` without one."""
    labels = customers.select(F.col("track_id").alias("customer_id"), "sub_segments")
    labelled = outcomes.join(labels, "customer_id", "left").groupBy(F.coalesce("sub_segments", F.lit("absent")).alias("sub_segments"))
    rates = labelled.agg(F.count("*").alias("labelled"), F.count_if(F.col("churned") == 1).alias("churned"))
    return rates.withColumn("churn_rate", F.col("churned") / F.col("labelled"))
