"""How the tokens of one tokenizer correspond to those of another, over a whole corpus.

Byte offsets at which tokens of both end cut a text into groups.  The last
tokens of a group end together, which links them.  Most groups are the same
bytes as one token of each; those are counted in arrays as long as the
vocabulary, and only the other links are shuffled.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..sources.workspace import materialize
from .vocabulary import LONGEST, REMEMBERED, PieceTable

# A single space between two characters that are not white space begins a token in both tokenizers.
_CUT = re.compile(r" (?=\S)(?<=\S )")
#: Two token ids are one number: the first times this, plus the second.
_PAIR = 1 << 32


class Alignments(dict):
    """A piece of text (a space goes before it) to its tokens under both tokenizers.

    Values are ``(tokens of A, tokens of B, groups, groups as text, ids of A in
    plain groups, pairs of the other groups)``, the last two as bytes of unsigned 32 and 64-bit
    integers; None where one tokenizer's bytes differ from the text.
    """

    _open: dict[tuple[str, str], Alignments] = {}

    def __init__(self, a_file: str, b_file: str) -> None:
        super().__init__()
        self.a = PieceTable(a_file, ids=True, prefix=" ")
        self.a.tokenizer.encode_special_tokens = True  # special strings inside texts are plain text
        byte_of = {char: byte for byte, char in self.a.written.items()}
        names = self.a.tokenizer.get_vocab(with_added_tokens=True)
        self.a_bytes = {i: bytes(byte_of.get(c, 63) for c in name) for name, i in names.items()}
        self.b = SentencePieceProcessor(model_file=b_file)
        size = self.b.get_piece_size()
        raw = [self.b.is_byte(i) for i in range(size)]
        pieces = [self.b.id_to_piece(i) for i in range(size)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if r else p.replace("▁", " ").encode() for p, r in zip(pieces, raw, strict=True)]
        whole = {text: i for i, text in enumerate(self.b_bytes) if not raw[i]}
        #: Id of the B token with the same bytes as each A token, -1 without one.
        self.same = np.full(max(self.a_bytes) + 1, -1, np.int64)
        for i, text in self.a_bytes.items():
            self.same[i] = whole.get(text, -1)
        self.twin = self.same.tolist()
        self.twins = [f"{a}|{b}" for a, b in enumerate(self.twin)]

    @classmethod
    def of(cls, a_file: str, b_file: str) -> Alignments:
        """The table of this Python worker; it and its tokenizer's table are emptied when they have grown to their bounds."""
        table = cls._open.get((a_file, b_file))
        if table is None:
            table = cls._open[a_file, b_file] = cls(a_file, b_file)
        if len(table) > REMEMBERED:
            table.clear()
        if len(table.a) > REMEMBERED // 4:
            table.a.clear()
        return table

    def __missing__(self, piece: str) -> tuple | None:
        value = self._aligned(piece)
        if len(piece) <= LONGEST:
            self[piece] = value
        return value

    def _aligned(self, piece: str) -> tuple | None:
        a, b = array("I", self.a[piece]).tolist(), self.b.encode(piece)
        text = b" " + piece.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != text or b"".join(map(self.b_bytes.__getitem__, b)) != text:
            return None
        plain, pairs, groups = [], [], []
        a_end = b_end = i = j = m = 0  # where the tokens read so far end, where the group began, and B tokens read
        for k, token in enumerate(a, 1):
            a_end += len(self.a_bytes[token])
            while b_end < a_end:
                b_end += len(self.b_bytes[b[m]])
                m += 1
            if a_end == b_end:
                if k == i + 1 and m == j + 1 and self.twin[token] == b[j]:
                    plain.append(token)
                    groups.append(self.twins[token])
                else:
                    pairs.append(token * _PAIR + b[m - 1])
                    groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
                i, j = k, m
        return len(a), len(b), len(groups), ";".join(groups), array("I", plain).tobytes(), array("Q", pairs).tobytes()


_NOTHING = (0, 0, 0, "", b"", b"")
_COLUMNS = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "plain", "pairs"]


def _whole(table: Alignments, text: str | None) -> tuple:
    """The alignment of a whole text, from those of its pieces."""
    found = [table[piece] for piece in _CUT.split(text)] if text else [None]
    if None in found:
        return _NOTHING
    a, b, groups, names, plain, pairs = zip(*found, strict=True)
    digest = hashlib.sha256(";".join(names).encode()).hexdigest()
    return sum(a), sum(b), sum(groups), digest, b"".join(plain), b"".join(pairs)


def _narrow(ids: bytes) -> bytes:
    """Ids as 16-bit integers; the first byte of the result says whether they are."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if not len(wide) or wide.max() < 1 << 16 else b"\x04" + ids


def _ids(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1).astype(np.int64)


def _pairs(stored: bytes) -> np.ndarray:
    """Pairs from their A ids followed by their B ids."""
    ids = _ids(stored)
    half = len(ids) // 2
    return ids[:half] * _PAIR + ids[half:]


def _stored_pairs(pairs: bytes) -> bytes:
    whole = np.frombuffer(pairs, "<u8")
    return _narrow(np.concatenate([whole // _PAIR, whole % _PAIR]).astype("<u4").tobytes())


def _aligned_texts(docs: DataFrame, a_file: str, b_file: str, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = Alignments.of(a_file, b_file)
            rows = [_whole(table, text.as_py()) for text in batch.column(1)]
            columns = [pa.array([row[k] for row in rows], pa.int64()) for k in range(3)]
            columns.append(pa.array([row[3] for row in rows], pa.string()))
            columns.append(pa.array([_narrow(row[4]) for row in rows], pa.binary()))
            columns.append(pa.array([_stored_pairs(row[5]) for row in rows], pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], _COLUMNS)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, plain binary, pairs binary")


def _counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """``a, b, n``: how many links of the corpus hold each pair of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(same), np.int64)
        for batch in batches:
            for plain in batch.column(0):
                totals += np.bincount(_ids(plain.as_py()), minlength=len(same))
            pairs = [_pairs(p.as_py()) for p in batch.column(1)]
            yield rows(*np.unique(np.concatenate(pairs), return_counts=True)) if pairs else rows(totals[:0], totals[:0])
        used = np.flatnonzero(totals)
        yield rows(used * _PAIR + same[used], totals[used])

    def rows(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs // _PAIR), pa.array(pairs % _PAIR), pa.array(n.astype(np.int64))], ["a", "b", "n"])

    return aligned.select("plain", "pairs").mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def token_links(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Each text's alignment, and how often each pair of tokens is linked in the corpus.

    ``a_file`` is a byte-level BPE for the tokenizers library, ``b_file`` a
    sentencepiece model that keeps texts as they are and puts a space before
    them; A gets that space too.  Both must be readable on every executor.
    The first result has for each row ``<id_col>, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups_sha256``: tokens of both, groups, links, links
    whose pair is the most frequent of its B token (ties included), the sum of
    the links' counts, and a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  The second is ``a, b, n``.

    Special strings inside texts are plain text.  NULL and empty texts, and
    those whose bytes a tokenizer does not give back, have no tokens: zeros
    and an empty digest.  An empty table gives empty results.
    """
    aligned = materialize(_aligned_texts(docs, a_file, b_file, id_col, text_col), "aligned-tokens")
    same = Alignments.of(a_file, b_file).same
    counts = materialize(_counts(aligned, same), "token-pairs")
    # Of two tokens that end together one ends with all bytes of the other.  So there are fewer pairs than
    # the vocabularies have bytes, however large the corpus is, and they fit on the driver and in every task.
    known = counts.toPandas()
    pairs = (known["a"] * _PAIR + known["b"]).to_numpy(np.int64)
    best = known["n"].to_numpy() == known.groupby("b")["n"].transform("max").to_numpy()
    order = np.argsort(pairs)
    shared = docs.sparkSession.sparkContext.broadcast((pairs[order], known["n"].to_numpy(np.int64)[order], best[order], same))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best, same = shared.value
        for batch in batches:
            sums = []
            for plain, other in zip(batch.column("plain"), batch.column("pairs"), strict=True):
                ids = _ids(plain.as_py())
                at = np.searchsorted(pairs, np.concatenate([ids * _PAIR + same[ids], _pairs(other.as_py())]))
                sums.append((np.count_nonzero(best[at]), n[at].sum()) if len(at) else (0, 0))
            columns = [batch.column(c) for c in ("id", "n_a", "n_b", "n_groups", "n_groups")]
            columns += [pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("groups_sha256")], names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = aligned.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", groups_sha256 string"
    return aligned.mapInArrow(run, schema).withColumnRenamed("id", id_col), counts
