"""Words of UTF-8 text found and hashed with numpy, for code that runs inside Spark tasks.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
letters count as lower case.  In UTF-8 every byte of a non-ASCII character is
0x80 or more, so words can be cut at byte level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Texts are worked through in blocks of about this many bytes, cut between words.
BLOCK_BYTES = 1 << 20

_codes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
IS_WORD = (_codes >= 128) | ((_codes >= 48) & (_codes <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
_NOT_WORD = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")
_SPACE = re.compile(rb"[ \t-\r]")

# A word's hash is the sum of its bytes' random values times powers of an odd base, modulo
# 2**64.  Prefix sums over a block then give the hash of any slice from two lookups.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverse_powers
    if n > len(_powers):
        size = max(n + n // 2, 1 << 16)
        for name, base in (("_powers", _BASE), ("_inverse_powers", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any slice of them can serve as a bucket."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of one block of text: byte positions and what their hashes come from."""

    data: bytes
    text: np.ndarray  # lower-cased bytes
    starts: np.ndarray
    ends: np.ndarray
    _sums: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        return mix((self._sums[ends] - self._sums[self.starts]) * _inverse_powers[self.starts])

    def word(self, i: int) -> bytes:
        return self.text[self.starts[i] : self.ends[i]].tobytes()


def cut_blocks(data: bytes, boundary: re.Pattern, size: int = BLOCK_BYTES) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of consecutive blocks that end just before a boundary byte."""
    at = 0
    while at < len(data):
        stop = boundary.search(data, at + size) if len(data) - at > size else None
        end = stop.start() if stop else len(data)
        yield at, data[at:end]
        at = end


def words(data: bytes, is_word: np.ndarray = IS_WORD) -> Words:
    """The words of one block; ``is_word`` says of each byte, lower-cased, whether it belongs to one."""
    text = LOWER[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = is_word[text]
    edges = np.flatnonzero(np.diff(inside))
    _grow(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_VALUE[text] * _powers[: len(text)], out=sums[1:])
    return Words(data, text, edges[::2], edges[1::2], sums)


def word_blocks(data: bytes | None) -> Iterator[tuple[int, Words]]:
    """Offset and words of each block of a text; None and empty texts have none."""
    for at, block in cut_blocks(data or b"", _NOT_WORD):
        yield at, words(block)


def overlapping_blocks(data: bytes | None, kept: int) -> Iterator[tuple[int, Words, int]]:
    """Blocks that begin with the last ``kept`` words of the one before: offset, words, and how many are repeated."""
    tail, tail_at, repeated = b"", 0, 0
    for at, fresh in word_blocks(data):
        block, origin = (words(tail + fresh.data), tail_at) if tail else (fresh, at)
        yield origin, block, repeated
        repeated = min(len(block), kept)
        cut = int(block.starts[-repeated]) if repeated else len(block.data)
        tail, tail_at = block.data[cut:], origin + cut


def space_blocks(data: bytes | None, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Blocks of a text cut at ASCII white space."""
    for _, block in cut_blocks(data or b"", _SPACE, size):
        yield block
