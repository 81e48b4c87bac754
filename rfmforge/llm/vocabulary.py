"""What the pieces of a text become under a tokenizer file, worked out once for each distinct piece."""

from __future__ import annotations

import unicodedata
from array import array

from tokenizers import Tokenizer, pre_tokenizers

#: Distinct pieces a worker remembers before it starts afresh; it bounds memory, not results.
REMEMBERED = 600_000
#: Longer pieces are encoded each time instead of being remembered.
LONGEST = 64
_STOPS = frozenset(".,;:!?)")


class PieceTable(dict):
    """Piece to token count, or to its ids as little-endian 32-bit integers.

    A piece is text that the tokenizer treats alike wherever it stands;
    ``prefix`` is put before each.  Plain lower-case words go straight to
    the tokenizer's BPE model, a closing stop is looked up apart from its
    word, and everything else runs through the whole tokenizer.
    """

    _open: dict[tuple[str, bool, str], PieceTable] = {}

    def __init__(self, file: str, ids: bool, prefix: str = "") -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenize = self.tokenizer.model.tokenize
        self.ids = ids
        self.prefix = prefix
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How the byte-level step writes each single byte, learned from characters that contain it.
        self.written: dict[int, str] = {}
        for code in [*range(0x800), *range(0x800, 0xD800, 0x40), *range(0xE000, 0x110000, 0x1000)]:
            raw = chr(code).encode()
            if any(b not in self.written for b in raw):
                self.written.update(zip(raw, letters.pre_tokenize_str(chr(code))[0][0], strict=True))
        self.start = prefix.translate(self.written)
        self.stops = {c: self._encoded(c) for c in _STOPS}
        self.specials = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    @classmethod
    def of(cls, file: str, ids: bool, prefix: str = "") -> PieceTable:
        """The table of this Python worker, emptied if it has grown to its bound."""
        table = cls._open.get((file, ids, prefix))
        if table is None:
            table = cls._open[file, ids, prefix] = cls(file, ids, prefix)
        if len(table) > REMEMBERED:
            table.clear()
        return table

    def _value(self, ids: list[int]) -> int | bytes:
        return array("I", ids).tobytes() if self.ids else len(ids)

    def _encoded(self, text: str) -> int | bytes:
        return self._value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str | bytes) -> int | bytes:
        word = piece.decode() if isinstance(piece, bytes) else piece
        lower = word.lower()
        if word[-1:] in self.stops and lower[:-1].isalpha():
            value = self[piece[:-1]] + self.stops[word[-1]]
        elif word == lower and word.isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)):
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.written)
            value = self._value([t.id for t in self.tokenize(self.start + written)])
        else:
            value = self._encoded(self.prefix + word)
        if len(piece) <= LONGEST:
            self[piece] = value
        return value
