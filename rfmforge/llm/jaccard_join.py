"""Documents whose word shingles are nearly the same set, and the groups that they form.

Very similar sets are cut into more parts than they have differences, so that
one part is equal in both.  For less similar ones, the first few members in any order of all
shingles have one in common.  Sets that meet in either way must also meet in
two other orders before their texts are fetched and compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import materialize
from .components import connected_groups
from .textbytes import mix, space_blocks, words

#: Frequent shingles sent to every task, which only serve to put them last in the orders.
FREQUENT = 1_000_000
#: Shingles a task looks through at once for frequent ones.
_HELD = 2_000_000
#: Tables of up to this many rows of short columns are sent to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: From this similarity on, in hundredths, sets are looked up by parts, which then hold about eight shingles each.  Unlike
#: texts often have a shingle in common, and more often the more texts there are, but hardly ever a whole part.
PARTS_FROM = 90
#: Sets compared with each other in one step.  More that share a shingle are dealt out to several steps.
CHUNK = 500
_ORDERS = tuple(np.array([0x2545F4914F6CDD1D, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93], np.uint64))
_PLACES = tuple(np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64))
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different runs of ``size`` words, or of all its words if there are fewer."""
    found = [words(block, _NOT_SPACE).hashes() for block in space_blocks(text)]
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    if len(hashes) == 0:
        return hashes
    width = min(size, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total + hashes[k : k + len(total)]) * _PLACES[k % 4]
    return np.unique(total)


def _size_limits(n: int, percent: int) -> list[int]:
    """The largest sizes of the group of sizes that ``n`` is in and of the group below.

    Similar sets are in the same group or in neighbouring ones.
    """
    if percent == 100:
        return [n]
    below, limit = 0, 0
    while limit < n:
        below, limit = limit, (limit + 1) * 100 // percent
    return [limit, below] if below else [limit]


def _parts(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set of sorted shingles; any two sets that are similar enough have one in common.

    Parts are ranges of shingles, as many for all sets of a group of sizes.  Each
    difference between two sets changes one part, and there are more parts than differences.
    Some spare parts make up for empty ones, which say nothing; only
    a set with more empty parts than that is looked up by them as well.
    """
    sums = np.zeros(len(own) + 1, np.uint64)
    np.cumsum(mix(own ^ _ORDERS[0]), out=sums[1:])
    found = []
    for largest in _size_limits(len(own), percent):
        differences = (100 - percent) * largest // percent
        spare = 1 + differences // 32 if differences else 0
        count = differences + 1 + spare
        held = np.bincount((((own >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64), minlength=count)
        ends = np.cumsum(held)
        parts = sums[ends] - sums[ends - held]
        empty = held == 0
        if np.count_nonzero(empty) > spare:
            parts[empty] = np.flatnonzero(empty).astype(np.uint64) + np.uint64(largest << 32)
        else:
            parts = parts[~empty]
        found.append(mix(parts))
    return np.concatenate(found)


def _frequent(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and the magnitude of how often tasks saw them.

    Tasks report shingles that they see several times.  Of those, the ones with
    at least one ``FREQUENT``-th of all reports are taken, so there are at most
    ``FREQUENT``.  Any choice gives complete results; this one keeps passages that many
    documents share from being what their sets are looked up by.
    """

    def reported(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        several = counts > 2
        return pa.RecordBatch.from_arrays([pa.array(hashes[several].view(np.int64)), pa.array(counts[several])], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(shingles(text.as_py(), size))
                n += len(held[-1])
                if n > _HELD:
                    yield reported(held)
                    held, n = [np.zeros(0, np.uint64)], 0
        yield reported(held)

    seen = texts.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    seen = materialize(seen, "frequent-shingles")
    total = seen.agg(F.sum("n")).first()[0] or 0
    found = seen.where(F.col("n") * FREQUENT >= total).toPandas()
    hashes = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.log2(found["n"].to_numpy(np.float64)[order]).astype(np.uint64)


def _profiles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """One row for each text: its set's size and hash, what it is looked up by, its first shingles in two more orders, and a parity sketch.

    The sketch has a bit for each place that an odd number of shingles fall on.
    Where two sketches differ the sets do too, so it bounds their difference from below.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_frequent(texts, size))

    def profile(text: bytes | None) -> tuple:
        own = shingles(text, size)
        n = len(own)
        if not n:
            return 0, None, [], [], [], b""
        known, magnitude = shared.value
        last = np.zeros(n, np.uint64)
        if len(known):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            last = np.where(known[at] == own, magnitude[at] + np.uint64(1), last)
        first = n + percent * n // -100 + 1
        orders = []
        for seed in _ORDERS[1:] if percent >= PARTS_FROM else _ORDERS:
            rank = (last << np.uint64(58)) | (mix(own ^ seed) >> np.uint64(6))
            orders.append(own[np.argpartition(rank, first - 1)[:first]])
        lookup = _parts(own, percent) if percent >= PARTS_FROM else orders[0]
        places = 1 << max(6, (n - 1).bit_length() - 1)
        odd = np.bincount(((own >> np.uint64(20)) & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
        key = int(np.bitwise_xor.reduce(mix(own * _PLACES[0])) ^ np.uint64(n))
        # The other orders only decide on given pairs, for which half of each hash will do.
        second, third = ((part >> np.uint64(32)).astype(np.uint32).view(np.int32) for part in orders[-2:])
        sketch = np.packbits(odd.astype(bool), bitorder="little").tobytes()
        return n, key - (1 << 64) if key >> 63 else key, lookup.view(np.int64), second, third, sketch

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [profile(text.as_py()) for text in batch.column(1)]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names)

    names = ["id", "text_hash", "n", "key", "lookup", "second", "third", "sketch"]
    rows = texts.select("id", "text", "text_hash")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text_hash long, n long, key long, lookup array<long>, second array<int>, third array<int>, sketch binary")


def _sent(table: DataFrame) -> DataFrame:
    """``table`` marked to be sent to every task if it is small, and never otherwise."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table.hint("merge")


def _shared_shingles(profiles: DataFrame, percent: int) -> DataFrame:
    """``key, token, sets``: which sets have which parts or first shingles in common, and how many.

    Both are called shingles here.  Long copies have very many in common.  A shingle is left out if another one
    is in all of its sets: either in the very same sets, or in those that are
    all best covered by that other shingle.  Sets that have a shingle in common
    only with much larger or smaller ones are left out too.
    """
    # Sizes that similar sets can have lie in the same band or in neighbouring ones.
    band = F.floor(F.ln("n") / math.log(100 / percent) + 1e-9).cast("int") if percent < 100 else F.col("n")
    entries = profiles.select("key", "n", F.explode("lookup").alias("token"))
    tokens = entries.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high")
    tokens = materialize(tokens.select("token"), "shared-shingles")
    shared = materialize(entries.join(_sent(tokens), "token").select("key", band.alias("band"), "token").distinct(), "set-shingles")
    nearby = Window.partitionBy("token").orderBy("band").rangeBetween(-1, 1)  # a shingle has few bands
    bands = shared.groupBy("token", "band").agg(F.count("*").alias("sets")).withColumn("near", F.sum("sets").over(nearby))
    bands = materialize(bands.where("near > 1").select("token", "band"), "shingle-bands")
    shared = materialize(shared.join(_sent(bands), ["token", "band"]).select("key", "token"), "set-shingles")
    holders = [F.bit_xor(F.xxhash64("key", F.lit(seed))).alias(f"holders{seed}") for seed in (1, 2)]
    alike = shared.groupBy("token").agg(F.count("*").alias("sets"), *holders).groupBy("sets", "holders1", "holders2")
    chosen = materialize(alike.agg(F.min("token").alias("token")).select("token", "sets"), "chosen-shingles")
    shared = materialize(shared.join(_sent(chosen), "token").select("key", "token", "sets"), "set-shingles")
    widest = shared.groupBy("key").agg(F.max(F.struct("sets", "token")).alias("widest")).select("key", "widest.token")
    widest = widest.withColumnRenamed("token", "widest")
    covers = shared.join(_sent(materialize(widest, "widest-shingles")), "key").groupBy("token").agg(F.min("widest").alias("low"), F.max("widest").alias("high"))
    needed = materialize(covers.where("low != high or token = low").select("token"), "needed-shingles")
    return materialize(shared.join(_sent(needed), "token"), "set-shingles")


class _Set:
    """What is known of a set before its text is read."""

    def __init__(self, row: dict) -> None:
        self.key, self.n, self.part, self.root = row["key"], row["n"], row["part"], row["root"]
        self.places = 8 * len(row["sketch"])
        self.sketch = int.from_bytes(row["sketch"], "little")
        # The same sketch with half as many places, for sets on the other side of a doubling.
        self.half = (self.sketch >> self.places // 2) ^ (self.sketch & ((1 << self.places // 2) - 1))

    def difference(self, other: _Set) -> int:
        """A lower bound of how many shingles only one of the two sets has."""
        if self.places == other.places:
            return (self.sketch ^ other.sketch).bit_count()
        return (self.half ^ other.sketch if self.places > other.places else self.sketch ^ other.half).bit_count()


def _possible(members: list[_Set], percent: int, across: bool) -> Iterator[tuple[float, _Set, _Set]]:
    """Pairs that may be similar enough, by their sizes and sketches, with their estimated distance."""
    members.sort(key=lambda s: (s.n, s.key))
    for i, large in enumerate(members):
        for j in range(i - 1, -1, -1):
            small = members[j]
            if 100 * small.n < percent * large.n:
                break
            if (across and small.part == large.part) or (small.root is not None and small.root == large.root):
                continue
            both = small.n + large.n
            apart = small.difference(large)
            if (100 + percent) * apart <= (100 - percent) * both:
                yield apart / both, small, large


def _spanning(pairs: Iterator[tuple[float, _Set, _Set]]) -> Iterator[tuple[_Set, _Set]]:
    """The closest of the pairs that suffice to connect all sets that ``pairs`` connect."""
    up: dict[int, int] = {}

    def top(k: int) -> int:
        while (above := up.get(k, k)) != k:
            up[k] = k = up.get(above, above)
        return k

    for _, a, b in sorted(pairs, key=lambda p: (p[0], p[1].key, p[2].key)):
        x, y = top(a.key), top(b.key)
        if x != y:
            up[x] = y
            yield a, b


def _candidates(sets: DataFrame, shared: DataFrame, percent: int, every_pair: bool) -> DataFrame:
    """``token, a, b``: pairs of keys to compare, for sets that have a first shingle in common.

    ``sets`` has ``key, n, sketch, root``.  Sets of the same root are
    known to be connected.  Of the sets that share a shingle, the pairs that
    connect them are returned, or with ``every_pair`` all that may be similar.
    """
    chunks = F.ceil(F.col("sets") / CHUNK).cast("int")
    part = F.pmod(F.xxhash64("key"), chunks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), chunks - 1), lambda k: F.struct(F.least(k, part).alias("i"), F.greatest(k, part).alias("j")))
    entries = shared.join(_sent(sets.select("key", "n", "sketch", "root")), "key").select("token", F.explode(cells).alias("cell"), F.struct("key", "n", "sketch", "root", part.alias("part")).alias("s"))
    blocks = entries.groupBy("token", "cell").agg(F.collect_list("s").alias("members")).where(F.size("members") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for token, across, rows in zip(*(batch.column(k) for k in range(3)), strict=True):
                pairs = _possible([_Set(row) for row in rows.as_py()], percent, across.as_py())
                chosen = ((a, b) for _, a, b in pairs) if every_pair else _spanning(pairs)
                found.extend((token.as_py(), min(a.key, b.key), max(a.key, b.key)) for a, b in chosen)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["token", "a", "b"])

    return blocks.select("token", (F.col("cell.i") != F.col("cell.j")).alias("across"), "members").mapInArrow(run, "token long, a long, b long")


def _compared(pairs: DataFrame, texts: DataFrame, profiles: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b, similar`` for every pair of keys: from the whole texts if the sets meet in the other orders too."""
    keys = materialize(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "compared-sets")
    about = [F.first("second").alias("second"), F.first("third").alias("third"), F.min("text_hash").alias("text_hash")]
    wanted = materialize(profiles.join(_sent(keys), "key", "left_semi").groupBy("key").agg(*about), "compared-sets")
    sides = [wanted.select(F.col("key").alias(k), F.col("second").alias(f"{k}2"), F.col("third").alias(f"{k}3")) for k in ("a", "b")]
    meeting = F.arrays_overlap("a2", "b2") & F.arrays_overlap("a3", "b3")
    pairs = materialize(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", meeting.alias("meet")), "met-pairs")
    fetched = texts.join(_sent(wanted.select("key", "text_hash")), "text_hash").groupBy("key").agg(F.first("text").alias("text"))
    fetched = materialize(fetched, "compared-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = shingles(x.as_py(), size), shingles(y.as_py(), size)
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similar, pa.bool_())], ["a", "b", "similar"])

    both = pairs.where("meet").join(fetched.select(F.col("key").alias("a"), F.col("text").alias("x")), "a").join(
        fetched.select(F.col("key").alias("b"), F.col("text").alias("y")), "b"
    )
    compared = both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long, similar boolean")
    return materialize(compared.unionByName(pairs.where("not meet").select("a", "b", F.lit(False).alias("similar"))), "compared-pairs")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when the sets of their runs of ``size`` words have a
    Jaccard similarity of ``percent`` hundredths or more; ``component_id`` is
    the smallest id that links lead to, the document's own included.  Words are
    cut at ASCII white space, with A-Z read as a-z.  A text of fewer words is one run; NULL, empty
    and blank texts have none and are linked with nothing.

    Equal sets count as one.  Of the sets that share a shingle only enough
    pairs to connect them are compared.  Where such a pair turns out not to be
    similar, all remaining pairs that might connect its sets are compared too, so no group is
    missed.  Sets are told apart by 64-bit hashes.  Rows without an id never
    name a group that has one.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.xxhash64(text_col).alias("text_hash"))
    profiles = materialize(_profiles(texts, size, percent), "shingle-profiles")
    shared = _shared_shingles(profiles, percent)
    met = _sent(materialize(shared.select("key").distinct(), "met-sets"))
    sets = profiles.join(met, "key", "left_semi").groupBy("key").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    sets = materialize(sets, "sets")

    alone = sets.withColumn("root", F.lit(None).cast("long"))
    pairs = materialize(_candidates(alone, shared, percent, every_pair=False), "candidates")
    compared = _compared(pairs.select("a", "b").distinct(), texts, profiles, size, percent)
    links = compared.where("similar").select("a", "b")
    groups = connected_groups(links)
    unlike = compared.where("not similar").select("a", "b")
    if unlike.head(1):
        open_tokens = _sent(materialize(pairs.join(unlike, ["a", "b"]).select("token").distinct(), "open-shingles"))
        rooted = sets.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
        rest = _candidates(materialize(rooted, "rooted-sets"), shared.join(open_tokens, "token", "left_semi"), percent, every_pair=True)
        rest = materialize(rest.select("a", "b").distinct().join(unlike, ["a", "b"], "left_anti"), "candidates")
        more = _compared(rest, texts, profiles, size, percent).where("similar").select("a", "b")
        if more.head(1):
            groups = connected_groups(links.unionByName(more))
    return _named(profiles, groups).withColumnRenamed("id", id_col)


def _named(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, n_shingles, component_id`` from the groups of keys."""
    smallest = profiles.where("key is not null").groupBy("key").agg(F.min("id").alias("smallest"))
    rooted = materialize(smallest.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")), "rooted-keys")
    names = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = materialize(rooted.join(names, "root").select("key", "component_id"), "set-groups")
    return profiles.join(named, "key", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
