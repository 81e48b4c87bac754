"""Exact duplicates: equal 128-bit content hash, then equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The group of equal texts each document belongs to.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``, one row per
    input row.  ``keep`` names the id that stays, ``smallest`` or ``largest``.

    Rows are counted by the MD5 of their text; only rows whose hash repeats
    carry their text on, and grouping those by hash and text compares the
    bytes, so texts that merely collide stay apart.  Counts and ids are
    combined before each shuffle, so a very large group of copies costs one
    row per task.

    NULL texts count as empty.  A NULL id never beats another one; a group
    with no ids has a NULL ``keep_id``.  Rows repeated with the same id and
    text are all marked kept; ``drop_exact_duplicates`` leaves one of them.
    An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select("id", "text", F.unhex(F.md5("text")).alias("hash"))
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    # Stored once: single texts without their bytes, repeated ones with them.
    flagged = materialize(
        rows.join(repeated, "hash", "left").select(
            "id", "hash", F.sha2("text", 256).alias("text_sha256"), F.when(F.col("n").isNotNull(), F.col("text")).alias("text")
        ),
        "hashed-texts",
    )
    groups = (
        flagged.where("text is not null")
        .groupBy("hash", "text")
        .agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups = materialize(groups, "text-groups")
    single = flagged.where("text is null").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    several = flagged.where("text is not null").join(groups, ["hash", "text"]).select("id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(several).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text: the one with the smallest id.

    NULL and empty texts count as equal.  Of rows equal in id and text any one
    stays.  Columns keep their names and order.  Copies are reduced inside
    each task before the one shuffle, which groups by hash and bytes.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = F.struct(F.col(id_col).isNull(), F.col(id_col))
    rest = docs.select(F.unhex(F.md5(text)).alias("hash"), text.alias("body"), order.alias("rank"), row.alias("row"))
    names = [c for c in docs.columns if c != text_col]
    # The text is the group's key already; the kept row only has to say whether it was NULL.
    slim = F.struct(F.col(f"row.`{text_col}`").isNull().alias("no_text"), *[F.col(f"row.`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    kept = rest.groupBy("hash", "body").agg(F.min_by(slim, F.col("rank")).alias("row"))
    back = {c: F.col(f"row.c{i}") for i, c in enumerate(names)}
    back[text_col] = F.when(~F.col("row.no_text"), F.col("body"))
    return kept.select(*[back[c].alias(c) for c in docs.columns])
