"""Idempotent sinks for micro-batches.

Each micro-batch is written to its own ``batch_id`` partition with dynamic
partition overwrite, so a batch replayed after a restart replaces its own
earlier attempt and nothing is counted twice.  Readers take the newest row
per key (a merge on read), which is a partial + final aggregate and needs no
rewrite of older batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition, replacing any earlier attempt."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def changelog(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to a changelog table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return write


def latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key in a changelog table."""
    cols = [c for c in log.columns if c not in keys and c != BATCH]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), BATCH).alias("_row"))
    return newest.select(*keys, "_row.*")
