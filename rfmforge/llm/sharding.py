"""Even shards whose files cover small boxes of several columns, along a Hilbert curve."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.workspace import materialize

#: Rows of one cell of the curve that are numbered in one task; larger cells are split.
RUN_ROWS = 100_000


def curve_position(point: tuple[int, ...], bits: int) -> int:
    """Place of a grid point on the Hilbert curve through a grid of ``2**bits`` points a side (Skilling's transform)."""
    x = list(point)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            if x[i] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = reduce(lambda t, level: t ^ ((1 << level) - 1) if x[-1] >> level & 1 else t, range(bits - 1, 0, -1), 0)
    return int("".join(str((v ^ turned) >> b & 1) for b in range(bits - 1, -1, -1) for v in x), 2)


def _number(df: DataFrame, name: str) -> Column:
    """A column's values as numbers in the same order; of strings and binaries, the first six bytes count."""
    column = F.col(f"`{name}`")
    kind = df.schema[name].dataType
    if isinstance(kind, T.StringType | T.BinaryType):
        return F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
    if isinstance(kind, T.DateType | T.TimestampType):
        return column.cast("timestamp").cast("double")
    return column.cast("double")


def hilbert_shards(df: DataFrame, dimensions: list[str], order_by: str, shards: int = 8, bits: int = 4) -> DataFrame:
    """``df`` with ``curve``, ``shard`` and ``slot``: rows in curve order, cut into runs of equal length.

    Each of ``dimensions`` is cut into ``2**bits`` ranges of about equally many rows,
    and rows are ordered by the curve through the resulting grid, then by a hash
    and ``order_by`` within a cell.  Row counts of any two shards differ by one at most;
    ``slot`` numbers a shard's rows from 0.  NULL values fall in the lowest range.

    Counts by cell, not rows, decide where each run of rows begins, and cells
    that hold many rows are split by the hash, so no task numbers more than
    about ``RUN_ROWS`` rows.
    """
    columns = df.columns
    numbers = [F.coalesce(_number(df, d), F.lit(float("-inf"))).alias(f"n{i}") for i, d in enumerate(dimensions)]
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.select(*numbers).agg(*[F.percentile_approx(f"n{i}", shares, 1000) for i in range(len(numbers))]).first()
    places = [
        reduce(add, [(n > F.lit(c)).cast("int") for c in sorted(set(at or []))], F.lit(0)) for n, at in zip(numbers, cuts, strict=True)
    ]
    cell = reduce(lambda whole, place: whole * 2**bits + place, places, F.lit(0))
    along = F.split(F.lit(",".join(str(curve_position(p, bits)) for p in product(range(2**bits), repeat=len(dimensions)))), ",")
    inner = F.xxhash64(F.col(f"`{order_by}`"))
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    placed = materialize(df.select(row, along.cast("array<int>")[cell].alias("curve"), inner.alias("hash")), "curve")

    sizes = placed.groupBy("curve").agg(F.count("*").alias("n"))
    # At most one row for each cell of the grid.
    split = placed.join(F.broadcast(sizes), "curve").withColumn("part", F.pmod("hash", F.ceil(F.col("n") / RUN_ROWS)))
    runs = split.groupBy("curve", "part").agg(F.count("*").alias("n"))
    before = Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(runs.select("curve", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "runs")
    total = placed.count()
    within = Window.partitionBy("curve", "part").orderBy("hash", f"row.`{order_by}`")
    ranked = split.join(runs, ["curve", "part"]).withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
    shard = F.expr(f"cast(rank * {shards} div {max(1, total)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select(
        *[F.col(f"row.`{c}`").alias(c) for c in columns], "curve", "shard", (F.col("rank") - first).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str, files: int = 64) -> None:
    """Write rows in shard and slot order, a folder for each shard, so that readers can skip files by their column ranges."""
    ordered = sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
