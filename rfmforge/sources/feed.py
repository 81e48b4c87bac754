"""The partner text feed: typed rows and the quarantine of bad records.

Every role arrives as text.  :func:`typed_feed` reads them strictly, giving
NULL for unreadable values instead of failing; :func:`quarantine` lists the
records that fail validation with the first reason, and :func:`clean_feed`
keeps the rest.  All three are row-local projections and filters, so they
stream as well as they batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.functions.text import is_blank, read_number, read_time

# Feed columns and the roles they carry.
FEED_MAPPING = {
    "cust_ref": "track_id",
    "txn_time": "tranx_date",
    "amount_text": "amount",
    "qty_text": "orders",
    "product": "product",
    "country": "country",
    "segment": "customer_type",
}

TYPED_COLUMNS = ("record_no", "track_id", "tranx_date", "amount", "orders", "product", "country", "customer_type")


def typed_feed(feed: DataFrame) -> DataFrame:
    """One typed row per feed record; the id stays exactly as stored."""
    return feed.select(
        "record_no",
        F.col("cust_ref").alias("track_id"),
        read_time("txn_time").alias("tranx_date"),
        read_number("amount_text").alias("amount"),
        read_number("qty_text").alias("orders"),
        "product",
        "country",
        F.col("segment").alias("customer_type"),
    )


def _reason() -> F.Column:
    return (
        F.when(is_blank("cust_ref"), F.lit("missing_customer"))
        .when(read_time("txn_time").isNull(), F.lit("bad_time"))
        .when(F.col("amount_text").isNotNull() & read_number("amount_text").isNull(), F.lit("bad_amount"))
        .when(F.col("qty_text").isNotNull() & read_number("qty_text").isNull(), F.lit("bad_quantity"))
    )


def with_reason(feed: DataFrame) -> DataFrame:
    """Feed records with ``reason``: the first failed check, or NULL."""
    return feed.withColumn("reason", _reason())


def quarantine(feed: DataFrame) -> DataFrame:
    """Records failing validation: ``record_no``, ``reason`` and the raw roles joined by ``|``."""
    raw = F.concat_ws(
        "|", *[F.coalesce(F.col(c), F.lit("")) for c in ("cust_ref", "txn_time", "amount_text", "qty_text")]
    )
    return with_reason(feed).where(F.col("reason").isNotNull()).select("record_no", "reason", raw.alias("raw_line"))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Typed rows of the records that pass validation."""
    return typed_feed(with_reason(feed).where(F.col("reason").isNull()))
