"""Spelling variants: words one edit apart, each pointing to a much more frequent spelling.

Every word's possible edits are generated inside tasks and looked up in Bloom
filters of the vocabulary, so that only edits that are probably words are
shuffled; a join with the vocabulary then removes the false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize
from .textbytes import mix

#: Different words a task counts before it passes them on; it bounds memory, not results.
HELD_WORDS = 500_000
#: Filter bytes sent to the tasks at once.  Larger vocabularies are looked up in several passes.
FILTER_BYTES = 64 << 20
#: A filter has one 64-bit cell for this many words, each of which sets up to ``MARKS`` bits of one cell.
WORDS_PER_CELL = 3
MARKS = 4
#: Letters worked on at once by numpy.
_BLOCK = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNDO = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def count_words(docs: DataFrame, min_length: int = 7, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word of ``min_length`` letters or more stands in the texts.

    A word is a maximal run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    read as a-z.  NULL texts have none.
    """
    letters = re.compile(rf"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def passed_on(counts: Counter) -> pa.RecordBatch:
        words = [w.encode().lower().decode() for w in counts]  # bytes.lower changes A-Z only
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letters.findall(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _codes(words: list[str], length: int) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length)


def _value(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


def _cells(sums: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and bits of each word in a filter of ``cells`` (a power of two), from its letters' weighted sum."""
    h = mix(sums)
    bits = np.zeros_like(h)
    for k in range(MARKS):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return (h >> np.uint64(6 * MARKS)) & np.uint64(cells - 1), bits


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Words of equal length together, as many at once as numpy should hold."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        step = max(1, _BLOCK // length)
        for at in range(0, len(group), step):
            yield length, group[at : at + step]


def _filter_cells(vocabulary: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``length, cell, bits`` of the Bloom filters of all word lengths, without empty cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words in _by_length(batch.column(0).to_pylist()):
                sums = (_value(_codes(words, length)) * _powers(_BASE, length)).sum(1, dtype=np.uint64)
                cell, bits = _cells(sums, sizes[length])
                columns = [pa.array(np.full(len(words), length), pa.int32()), pa.array(cell.astype(np.int64)), pa.array(bits.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["length", "cell", "bits"])

    marked = vocabulary.select("word").mapInArrow(run, "length int, cell long, bits long")
    return marked.groupBy("length", "cell").agg(F.bit_or("bits").alias("bits"))


def _passes(sizes: dict[int, int]) -> list[dict[int, tuple[int, int]]]:
    """Cell ranges of each length's filter, in groups of at most ``FILTER_BYTES``."""
    most, groups, room = FILTER_BYTES // 8, [{}], FILTER_BYTES // 8
    for length, cells in sorted(sizes.items()):
        at = 0
        while at < cells:
            if not room:
                groups.append({})
                room = most
            end = min(cells, at + room)
            groups[-1][length] = (at, end)
            room -= end - at
            at = end
    return groups


def _probable_edits(words: DataFrame, filters: dict[int, tuple[int, int, np.ndarray]], letters: list[str]) -> DataFrame:
    """``word, other``: edits of each word that a filter may hold.

    An edit deletes a letter or replaces it by a later one, which finds each
    pair of neighbouring words from one side.  ``filters`` has by length the
    number of cells in all, the first one sent, and the cells.
    """
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def held(sums: np.ndarray, length: int) -> np.ndarray:
        cells, first, part = shared.value[length]
        cell, bits = _cells(sums, cells)
        at = cell.astype(np.int64) - first
        inside = (at >= 0) & (at < len(part))
        return inside & ((part[np.where(inside, at, 0)] & bits) == bits)

    def edits(length: int, group: list[str]) -> Iterator[tuple[str, str]]:
        codes = _codes(group, length)
        powers, values = _powers(_BASE, length), _value(codes)
        sums = np.cumsum(values * powers, axis=1, dtype=np.uint64)
        if length - 1 in shared.value:
            # What follows the deleted letter moves one place forward.
            rest = (sums[:, -1:] - sums) * _UNDO
            before = sums - values * powers
            last = np.ones(codes.shape, bool)
            last[:, :-1] = codes[:, 1:] != codes[:, :-1]  # of equal letters in a row, one deletion
            for w, i in np.argwhere(last & held(before + rest, length - 1)):
                yield group[w], group[w][:i] + group[w][i + 1 :]
        if length in shared.value:
            for letter in letters:
                new = _value(np.array([ord(letter)], np.uint32))[0]
                later = codes < ord(letter)
                for w, i in np.argwhere(later & held(sums[:, -1:] + (new - values) * powers, length)):
                    yield group[w], group[w][:i] + letter + group[w][i + 1 :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, group in _by_length(batch.column(0).to_pylist()):
                found = list(edits(length, group))
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["word", "other"])

    lengths = sorted({n + more for n in filters for more in (0, 1)})
    return words.select("word").where(F.char_length("word").isin(lengths)).mapInArrow(run, "word string, other string")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n``, both ways round, for all words of ``vocabulary(word, n)`` that are one edit apart.

    An edit inserts, deletes or replaces one code point.  ``word`` must have
    no repeated, empty or NULL values.
    """
    lengths = vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("words")).collect()
    sizes = {r["length"]: 1 << max(4, (r["words"] // WORDS_PER_CELL).bit_length()) for r in lengths}
    letters = [r[0] for r in vocabulary.select(F.explode(F.regexp_extract_all("word", F.lit("(?s)(.)")))).distinct().collect()]
    cells = materialize(_filter_cells(vocabulary, sizes), "word-filters")
    found = []
    for group in _passes(sizes):
        filters = {}
        for length, (first, end) in group.items():
            filters[length] = (sizes[length], first, np.zeros(end - first, np.uint64))
        ranges = [f"(length = {length} and cell >= {first} and cell < {end})" for length, (first, end) in group.items()]
        if ranges:
            for length, part in cells.where(" or ".join(ranges)).toPandas().groupby("length"):
                _, first, held = filters[length]
                held[part["cell"].to_numpy() - first] = part["bits"].to_numpy().view(np.uint64)
            found.append(_probable_edits(vocabulary, filters, letters))
    if not found:
        return vocabulary.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n"))
    probable = found[0]
    for more in found[1:]:
        probable = probable.unionByName(more)
    known = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = materialize(probable.join(known, "other").join(vocabulary, "word").select("word", "n", "other", "other_n"), "word-pairs")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``forms(word, form)``: where following forms ends.

    Each turn doubles the steps taken.  A form is more frequent than its word,
    so there are no loops and few turns.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = materialize(moved, "word-roots")
        if not moved.where("moved").head(1):
            return roots
        roots = moved.select("word", "root")


def spelling_variants(counts: DataFrame, ratio: int = 10, min_count: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``counts(word, n)`` that occurs ``min_count`` times or more.

    Two words are near if one edit of a code point makes one of the other.
    ``form`` is the most frequent near word (of equally frequent ones the
    first in code-point order) if it is at least ``ratio`` (2 or more) times
    as frequent, else NULL.  ``root`` is where following forms ends, the word itself if it
    has none.  An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    vocabulary = materialize(counts.where((F.col("n") >= min_count) & (F.char_length("word") > 0)).select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other"))).alias("best")
    near = neighbours(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    close = -F.col("best.less") >= F.col("n") * ratio
    forms = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(close, F.col("best.other")).alias("form"), F.when(close, -F.col("best.less")).alias("form_n"),
    )
    forms = materialize(forms, "word-forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
