"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize
from .vocabulary import PieceTable

#: Pieces that one task packs together, on average.
GROUP_PIECES = 40_000
_ID_BYTES = 4


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, piece, start, length, ids_crc32``: each document's ids and ``end_id``, cut at ``capacity``.

    The tokenizer must drop white space and treat what stands between it apart,
    so each distinct run of other characters is encoded once in a worker.
    ``ids_crc32`` covers the piece's ids as little-endian 32-bit integers.
    NULL texts count as empty and give one piece of one id.
    """
    names = ["id", "piece", "start", "length", "ids_crc32"]
    end = end_id.to_bytes(_ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = PieceTable.of(tokenizer_file, ids=True)
            rows, places = [], []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or b""
                lower = text.lower()
                # The tokenizer reads A-Z as a-z itself, but only after it has looked for special strings.
                pieces = text.split() if any(map(lower.__contains__, table.specials)) else lower.split()
                ids = b"".join(map(table.__getitem__, pieces)) + end
                for k, at in enumerate(range(0, len(ids), capacity * _ID_BYTES)):
                    part = ids[at : at + capacity * _ID_BYTES]
                    rows.append((k, at // _ID_BYTES, len(part) // _ID_BYTES, zlib.crc32(part)))
                    places.append(i)
            columns = np.array(rows, np.int64).reshape(-1, 4)
            taken = batch.column(0).take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([taken, pa.array(columns[:, 0], pa.int32()), *map(pa.array, columns[:, 1:].T)], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items, longest first, each put into the fullest bin that has room; the bins as lists of item numbers."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has exactly r places left
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


class _Search:
    """Local search that drains the emptiest bins into the other bins that have room.

    Every step puts more into a fuller bin and less into the drained one, so
    the sum of squared fills grows with each and the search ends.
    """

    def __init__(self, lengths: list[int], bins: list[list[int]], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.bins = bins
        self.fill = [sum(lengths[i] for i in b) for b in bins]

    def _put(self, source: int, target: int, give: list[int], take: list[int]) -> None:
        for i in give:
            self.bins[source].remove(i)
        for i in take:
            self.bins[target].remove(i)
        self.bins[source] += take
        self.bins[target] += give
        gain = sum(self.lengths[i] for i in give) - sum(self.lengths[i] for i in take)
        self.fill[source] -= gain
        self.fill[target] += gain

    def _largest(self, b: int, most: int = 12) -> list[int]:
        """The documents of a bin that steps consider."""
        return sorted(self.bins[b], key=self.lengths.__getitem__, reverse=True)[:most]

    def _step(self, source: int, targets: list[int]) -> bool:
        """The best single change between ``source`` and a fuller bin: a move, one for one, or two for one."""
        own = self._largest(source)
        pairs = [([a, b], self.lengths[a] + self.lengths[b]) for n, a in enumerate(own) for b in own[n + 1 :]]
        gifts = [([a], self.lengths[a]) for a in own]
        best: tuple[int, int, list[int], list[int]] | None = None
        for target in targets:
            room = self.capacity - self.fill[target]
            if target == source or not room or not self.bins[target] or self.fill[target] < self.fill[source]:
                continue
            held = self._largest(target)
            swaps = [(gift, gift_len, [], 0) for gift, gift_len in gifts]
            swaps += [(gift, n, [h], self.lengths[h]) for gift, n in gifts + pairs for h in held]
            swaps += [
                (gift, n, [h, k], self.lengths[h] + self.lengths[k]) for gift, n in gifts for at, h in enumerate(held) for k in held[at + 1 :]
            ]
            for give, given, take, taken in swaps:
                gain = given - taken
                if 0 < gain <= room and (best is None or gain > best[0]):
                    best = gain, target, give, take
            if best and best[0] == self.fill[source]:
                break
        if best is None:
            return False
        self._put(source, best[1], best[2], best[3])
        return True

    def run(self, near: int = 400, patience: int = 100) -> list[list[int]]:
        """Drain bins from the emptiest on into the ``near`` next ones, until ``patience`` in a row could not be emptied."""
        order = [b for b in range(len(self.bins)) if self.fill[b] < self.capacity]
        free = sum(self.capacity - self.fill[b] for b in order)
        stuck: set[int] = set()
        failed = 0
        while free >= self.capacity and failed < patience:  # with less room the documents need every bin that is left
            order = sorted((b for b in order if 0 < self.fill[b] < self.capacity), key=self.fill.__getitem__)
            at = next((k for k, b in enumerate(order[:-1]) if b not in stuck), None)
            if at is None:
                break
            source, changed = order[at], False
            while self.bins[source] and self._step(source, order[at + 1 : at + near + 1]):
                changed = True
            if changed:
                stuck.clear()  # other bins have changed and may take more now
            if self.bins[source]:
                stuck.add(source)
                failed += 1
            else:
                free -= self.capacity
                failed = 0
        return [b for b in self.bins if b]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: best fit, then local search between the bins that are not full."""
    return _Search(lengths, best_fit(lengths, capacity), capacity).run()


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity`` tokens.

    ``pieces`` needs a ``length`` column with values from 1 to ``capacity``;
    other columns are kept.  Rows are dealt evenly at random into groups of
    about ``GROUP_PIECES``, whatever their ids, and every group is packed on its
    own, so tasks stay alike at any size and each group leaves at most a few
    sequences part-filled.  An empty table gives an empty result.
    """
    pieces = materialize(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    columns = pieces.columns

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        bins = pack_lengths(rows["length"].tolist(), capacity)
        order = np.array([i for b in bins for i in b], np.int64)
        sizes = np.array([len(b) for b in bins])
        rows = rows.iloc[order]
        ends = rows["length"].to_numpy().cumsum()
        starts = ends - rows["length"].to_numpy()
        first = np.repeat(starts[np.cumsum(sizes) - sizes], sizes)
        sequence = (np.int64(rows["__group"].iloc[0]) << 32) + np.repeat(np.arange(len(bins)), sizes)
        return rows[columns].assign(sequence_id=sequence, offset=starts - first)

    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), F.lit(groups)).cast("int"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("__group").applyInPandas(run, schema)
