"""Nested shop orders flattened to typed roles.

Struct fields are addressed by dotted names, so the same column mapping
mechanism serves nested and flat sources; a NULL struct gives NULL fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order document fields and the roles they carry.
ORDER_DOCS_MAPPING = {
    "buyer.buyer_id": "track_id",
    "placed_at": "tranx_date",
    "payment.gross_amount": "amount",
    "item_count": "orders",
    "buyer.country": "country",
    "buyer.buyer_type": "customer_type",
}


def flat_orders(docs: DataFrame) -> DataFrame:
    """One row per order with its typed roles."""
    return docs.select(
        "order_ref",
        F.col("buyer.buyer_id").alias("track_id"),
        F.col("placed_at").try_cast("timestamp_ntz").alias("tranx_date"),
        F.col("payment.gross_amount").cast("double").alias("amount"),
        F.col("item_count").cast("double").alias("orders"),
        F.col("buyer.country").alias("country"),
        F.col("buyer.buyer_type").alias("customer_type"),
    )
