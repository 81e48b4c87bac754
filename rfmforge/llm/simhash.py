"""Near duplicates by SimHash: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize
from .components import connected_groups
from .textbytes import space_blocks

SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are cut at ASCII white space and A-Z lower-cased.  A bit is set if
    more than half of the shingles' XXH64 values have it.  A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    counts, total, carried = np.zeros(64, np.int64), 0, []
    for block in space_blocks(text):
        found = carried + block.lower().split()
        if len(found) >= shingle:
            runs = zip(*(found[i:] for i in range(shingle)), strict=False)
            hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            total += len(hashes)
        carried = found[max(0, len(found) - shingle + 1) :]
    if not total:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(carried), SEED)).astype(np.int64)) if carried else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, fingerprint`` (a signed 64-bit integer) of every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def _ball(bits: int, radius: int) -> list[int]:
    """Every mask of ``bits`` bits with at most ``radius`` of them set."""
    return [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]


def fingerprint_links(marks: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """``a, b`` for all pairs a < b of different fingerprints with at most ``max_bits`` bits between them.

    ``marks`` has distinct values in ``fingerprint``.  Of ``segments`` parts of
    two such fingerprints, at least one differs in ``max_bits // segments``
    bits or fewer.  So every fingerprint is stored once for each segment, looked up
    under each value within that distance, and the matches' complete distance
    is checked.  Two segments keep the lookup keys at 32 bits, which stay
    selective for billions of fingerprints.
    """
    width, spare = divmod(64, segments)
    stored, asked, at = [], [], 0
    for s in range(segments):
        bits = width + (s < spare)
        part = F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << bits) - 1 if bits < 64 else -1))
        stored.append(F.struct(F.lit(s).alias("segment"), part.alias("key")))
        masks = F.split(F.lit(",".join(map(str, _ball(bits, max_bits // segments)))), ",").cast("array<long>")
        asked.append(F.struct(F.lit(s).alias("segment"), part.alias("part"), masks.alias("masks")))
        at += bits
    table = marks.select(F.col("fingerprint").alias("b"), F.explode(F.array(*stored)).alias("s")).select("b", "s.*")
    lookups = (
        marks.select(F.col("fingerprint").alias("a"), F.explode(F.array(*asked)).alias("s"))
        .select("a", "s.segment", "s.part", F.explode("s.masks").alias("mask"))
        .select("a", "segment", F.col("part").bitwiseXOR(F.col("mask")).alias("key"))
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # There are many lookups for each stored row, which Spark's size estimates miss; neither side is broadcast.
    return lookups.hint("merge").join(table, ["segment", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, segments: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    or fewer; ``component_id`` is the smallest id that links lead to, the
    document's own included.  Only distinct fingerprints are compared, so
    copies never form pairs.  NULL, empty and blank texts share fingerprint 0
    and are linked like any other.  Rows without an id get a component, but
    never name one unless it has no other.
    """
    marks = materialize(fingerprints(docs, shingle, id_col, text_col).withColumnRenamed(id_col, "id"), "fingerprints")
    distinct = materialize(marks.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_groups(fingerprint_links(distinct, max_bits, segments)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marks.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one whose id names the group.

    Rows without an id stay only if no row of their group has one.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col=id_col, text_col=text_col)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("__kept")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__kept"]), "left_semi")
