"""Benchmark items found in, and removed from, training texts with a generalised suffix automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .textbytes import Words, mix, overlapping_blocks, word_blocks, words

#: Benchmark words that one automaton holds; more items make more automata, each sent to the executors by itself.
AUTOMATON_WORDS = 200_000


@dataclass
class Automaton:
    """All runs of words of some items, as states that share their continuations.

    ``windows`` names the items of each state whose ``window``-word runs end
    there, ``whole`` those shorter items that end there as a whole, with
    their length.
    """

    window: int
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    after: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    windows: dict[int, set[str]] = field(default_factory=lambda: defaultdict(set))
    whole: dict[int, set[tuple[int, str]]] = field(default_factory=lambda: defaultdict(set))
    shortest: int = 0
    pairs: np.ndarray | None = None

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.after.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.after) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the part of ``target`` that ``state`` reaches by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, dict(self.after[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.after[last]:
            return self._split(last, word, self.after[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.after[last]:
            self.after[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.after[last][word])
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """State and length of the longest run of item words that ends with ``word``."""
        while state and word not in self.after[state]:
            state = self.link[state]
            matched = self.length[state]
        if word in self.after[state]:
            return self.after[state][word], matched + 1
        return 0, 0

    def ending(self, state: int, length: int) -> int:
        """The state of the last ``length`` words matched."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state


def build_automaton(items: list[tuple[str, bytes]], window: int) -> Automaton:
    """The automaton of ``(id, text)`` items; texts without words add nothing."""
    made = Automaton(window)
    sequences = []
    for name, text in items:
        found = [w for _, block in word_blocks(text) for w in (block.word(i) for i in range(len(block)))]
        if not found:
            continue
        ids = [made.vocabulary.setdefault(w, len(made.vocabulary)) for w in found]
        sequences.append((name, ids))
        last = 0
        for word in ids:
            last = made._extend(last, word)
    hashes = [words(b" ".join(made.vocabulary)).hashes()] if made.vocabulary else []
    keys = []
    for name, ids in sequences:
        state = matched = 0
        for n, word in enumerate(ids, 1):
            state, matched = made.step(state, matched, word)
            if n >= window:
                made.windows[made.ending(state, window)].add(name)
        if len(ids) < window:
            made.whole[made.ending(state, len(ids))].add((len(ids), name))
        keys.append(_pair_keys(hashes[0][ids]) if len(ids) > 1 else hashes[0][ids])
    made.shortest = min((min(len(ids), window) for _, ids in sequences), default=0)
    # A table of the items' neighbouring words (single words, if an item has only one), by hash,
    # sparse enough that other texts rarely meet it.
    size = 1 << max(16, int(sum(map(len, keys)) * 32).bit_length())
    made.pairs = np.zeros(size, bool)
    for k in [hashes[0]] if made.shortest == 1 else keys:
        made.pairs[k & np.uint64(size - 1)] = True
    return made


def _pair_keys(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


@dataclass
class Matches:
    """Where items occur in a text: hit words with their byte ranges, and the items."""

    n_words: int = 0
    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    items: set[str] = field(default_factory=set)


def _runs(automaton: Automaton, block: Words) -> Iterator[tuple[int, int]]:
    """Stretches of words that can hold a window: every neighbouring pair also stands in some item."""
    hashes = block.hashes()
    single = automaton.shortest == 1
    keys = hashes if single else _pair_keys(hashes)
    known = np.zeros(len(keys) + 2, np.int8)
    known[1:-1] = automaton.pairs[keys & np.uint64(len(automaton.pairs) - 1)]
    edges = np.flatnonzero(np.diff(known))
    firsts, lasts = edges[::2], edges[1::2] + (not single)
    long_enough = lasts - firsts >= automaton.shortest
    yield from zip(firsts[long_enough].tolist(), lasts[long_enough].tolist(), strict=True)


def match(automaton: Automaton, text: bytes | None) -> Matches:
    """Every word of ``text`` inside an occurrence of an item's window, and those items.

    Blocks of a long text overlap by a window's words, so no occurrence is lost
    between them.
    """
    found, window = Matches(), automaton.window
    hits: set[tuple[int, int]] = set()
    for origin, block, repeated in overlapping_blocks(text, window - 1):
        found.n_words += len(block) - repeated
        for first, last in _runs(automaton, block) if automaton.shortest else ():
            state = matched = 0
            for i in range(first, last):
                state, matched = automaton.step(state, matched, automaton.vocabulary.get(block.word(i), -1))
                reach = 0
                if matched >= window:
                    reach = window
                    found.items |= automaton.windows[automaton.ending(state, window)]
                above = state
                while above > 0 and automaton.whole:
                    for length, name in automaton.whole.get(above, ()):
                        if length <= matched:
                            reach = max(reach, length)
                            found.items.add(name)
                    above = automaton.link[above]
                for k in range(i - reach + 1, i + 1):
                    hits.add((origin + int(block.starts[k]), origin + int(block.ends[k])))
    if hits:
        found.starts, found.ends = map(list, zip(*sorted(hits), strict=True))
    return found


def _match_all(automata: list[Broadcast], text: bytes | None) -> Matches:
    """What one automaton of all the items would find in ``text``."""
    found = [match(automaton.value, text) for automaton in automata]
    hits = sorted({hit for one in found for hit in zip(one.starts, one.ends, strict=True)})
    return Matches(found[0].n_words, [start for start, _ in hits], [end for _, end in hits], set().union(*(one.items for one in found)))


def _automata(items: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[Broadcast]:
    """The items in automata of bounded size, sent to the executors one after another."""
    context = items.sparkSession.sparkContext
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).cast("binary").alias("text"))
    held: list[tuple[str, bytes]] = []
    size = 0
    for row in rows.where("text is not null").toLocalIterator():
        held.append((row["id"], bytes(row["text"])))
        size += sum(len(block) for _, block in word_blocks(held[-1][1]))
        if size >= AUTOMATON_WORDS:
            yield context.broadcast(build_automaton(held, window))
            held, size = [], 0
    yield context.broadcast(build_automaton(held, window))


_FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


def find_items(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``<id_col>, n_words, starts, ends, items`` of every row: hit words by byte range, and item ids as text.

    A word is a run of ASCII letters, digits and non-ASCII characters, ASCII
    letters in lower case.  A document word is hit if it lies in an occurrence
    of ``window`` consecutive words of an item, or of a whole shorter item.

    Texts stream through an automaton of the items, which gives at each word the
    longest run of item words that ends there.  Items beyond
    ``AUTOMATON_WORDS`` words go into further automata, whose hits in a text are
    put together.  NULL texts have no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    automata = list(_automata(items, window, item_id_col, item_text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
        for batch in batches:
            found = [_match_all(automata, text.as_py()) for text in batch.column(1)]
            columns = [pa.array(c, t) for c, t in zip(
                ([m.n_words for m in found], [m.starts for m in found], [m.ends for m in found], [sorted(m.items) for m in found]),
                schema.types, strict=True,
            )]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *schema.names])

    return rows.mapInArrow(run, f"id {kind}, {_FOUND}").withColumnRenamed("id", id_col)


def remove_items(
    docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without benchmark passages of ``window`` or more words.

    Each run of hit words is replaced by a line break.  If taking a run out brings
    the words of another occurrence together, that is removed as well.
    Documents of which more than ``max_coverage`` of the words are hit go as a
    whole.  Texts without a hit, NULL and empty ones included, stay as they
    are, as do all other columns.
    """
    kind = T.StructType([T.StructField("text", T.StringType()), T.StructField("keep", T.BooleanType())])
    automata = list(_automata(items, window, item_id_col, item_text_col))

    def clean(text: str | None) -> Row | tuple[str | None, bool]:
        data, hit, total = (text or "").encode(), 0, 0
        while True:
            found = _match_all(automata, data)
            total = total or found.n_words
            hit += len(found.starts)
            if not found.starts or hit > max_coverage * total:
                break
            data = _without(data, found)
        return (text if not hit else data.decode()), hit <= max_coverage * total

    # Not deterministic for the optimizer, which would otherwise run it for the filter and again for the text.
    cleaned = F.udf(clean, kind, useArrow=True).asNondeterministic()(F.col(text_col))
    return docs.withColumn("__clean", cleaned).where("__clean.keep").withColumn(text_col, F.col("__clean.text")).drop("__clean")


def _without(data: bytes, found: Matches) -> bytes:
    """The text with each run of neighbouring hit words, and what stands between them, as one line break."""
    parts, kept_to = [], 0
    block_ends = found.ends
    first = 0
    for k in range(1, len(found.starts) + 1):
        between = data[block_ends[k - 1] : found.starts[k]] if k < len(found.starts) else None
        if between is None or len(words(between)):
            parts += [data[kept_to : found.starts[first]], b"\n"]
            kept_to, first = block_ends[k - 1], k
    return b"".join(parts) + data[kept_to:]
