"""Connected groups of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize


#: Up to this many links are merged in one task, which spares every further turn its shuffles.
FEW_LINKS = 300_000


def _priority(node: Column, turn: int) -> Column:
    return F.xxhash64(node, F.lit(turn))


def _nodes(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; nodes share a root exactly if a path joins them.

    Each turn merges every node into its neighbour (or itself) of least random
    priority and carries the links over to the merged nodes, which about
    halves them, so the number of turns grows with the logarithm of the
    longest path.  Links only meet in grouped minima and joins, so a node with
    very many links is no single task's work.  Once ``FEW_LINKS`` or fewer are
    left, the same turns run in a single partition.  Every turn is stored in
    the checkpoint folder.  Self-links make single groups; NULL ends are ignored.
    """
    both = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
    links = links.select("a", "b").where("a is not null and b is not null").distinct()
    links = materialize(links, "links")
    groups, before = _nodes(links), None
    links, turn = links.where("a != b"), 0
    while left := links.count():
        turn += 1
        if before is None and left <= FEW_LINKS:
            before, groups = groups, _nodes(links.coalesce(1))
        if before is not None:
            links, groups = links.coalesce(1), groups.coalesce(1)
        ends = links.select(F.explode(both).alias("e")).select("e.*")
        best = F.min(F.struct(_priority(F.col("other"), turn).alias("p"), F.col("other").alias("n")))
        chosen = ends.groupBy("node").agg(best.alias("m")).select(
            "node",
            F.when(F.struct(_priority(F.col("node"), turn).alias("p"), F.col("node").alias("n")) < F.col("m"), F.col("node"))
            .otherwise(F.col("m.n")).alias("into"),
        )
        chosen = materialize(chosen, "merged")
        if before is not None:
            chosen = chosen.coalesce(1)
        groups = materialize(_renamed(groups, chosen), "groups")
        links = (
            links.join(chosen.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(chosen.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        links = materialize(links, "links")
    if before is None:
        return groups
    return materialize(_renamed(before, groups.withColumnRenamed("root", "into")), "groups")


def _renamed(groups: DataFrame, merged: DataFrame) -> DataFrame:
    """``groups`` with each root replaced by what ``merged(node, into)`` has merged it into."""
    into = merged.select(F.col("node").alias("root"), "into")
    return groups.join(into, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
