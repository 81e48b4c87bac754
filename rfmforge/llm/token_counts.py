"""Token counts of whole texts without building their ids."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vocabulary import PieceTable

# A single space between two characters that are not white space always starts a new
# pre-token, whatever surrounds it, so texts can be cut there.
_CUT = re.compile(r" (?=\S)(?<=\S )")


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_bytes, n_tokens`` of every row's whole text under a byte-level BPE.

    Texts are cut into pieces that are tokenized alike wherever they stand.
    A worker counts each distinct piece once, joins the counts to the pieces
    of each document by lookup and sums them; no ids are kept and
    nothing is shuffled.  ``tokenizer_file`` must be readable on every executor.

    NULL counts as empty: no bytes, no tokens.  Special strings inside
    texts count as the tokenizer library does by default; none are added.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opening, spaced = PieceTable.of(tokenizer_file, False), PieceTable.of(tokenizer_file, False, prefix=" ")
            texts = [value.as_py() or "" for value in batch.column(1)]
            tokens = []
            for text in texts:
                first, *rest = _CUT.split(text)
                tokens.append(opening[first] + sum(map(spaced.__getitem__, rest)))
            sizes = [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
