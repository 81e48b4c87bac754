import os
import random
import zlib
from array import array
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rfmforge.llm.packing import pack, pack_lengths, token_pieces
from rfmforge.llm.sharding import curve_position, hilbert_shards, write_shards
from rfmforge.llm.token_counts import count_tokens

PARTS = ["a", "The", " ", "  ", "\n", "'s", "É", "é", "́", "ß", "İ", "Σ", "12", "½", "一", "🙂", " ", " ", "\x1c", "\x00", "<|endoftext|>", "<|EndOfText|>", ".", "!!", "don't"]


def texts():
    rng = random.Random(4)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(1500)]


def test_token_counts_equal_the_library(spark, odd_docs, tokenizers_dir):
    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(texts(), 100)), "doc_id long, text string"))
    library = Tokenizer.from_file(file)
    expected = Counter((r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter(map(tuple, count_tokens(docs, file).collect())) == expected


def test_packed_pieces_hold_every_id_once(spark, odd_docs, tokenizers_dir):
    file = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    docs = odd_docs.where("doc_id is not null").select("doc_id", "text").distinct()
    docs = docs.unionByName(spark.createDataFrame(list(enumerate(texts(), 100)), "doc_id long, text string"))
    library = Tokenizer.from_file(file)
    ids = {r["doc_id"]: [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    rows = pack(token_pieces(docs, file, capacity=64), capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, own in ids.items():
        cut = [own[i : i + 64] for i in range(0, len(own), 64)]
        assert sorted(pieces[doc]) == [(k, 64 * k, len(c), zlib.crc32(array("I", c).tobytes())) for k, c in enumerate(cut)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= sum(map(len, ids.values())) / 64 * 1.01 + 2
    assert pack(token_pieces(docs.limit(0), file)).count() == 0


def test_local_search_saves_bins_that_best_fit_leaves():
    # Best fit makes 5+5, 4+4, 3+3+3 and 3; exchanging a 4 for a 3 lets the last bin empty into another.
    assert len(pack_lengths([5, 5, 4, 4, 3, 3, 3, 3], 10)) == 3
    assert pack_lengths([], 10) == []
    # Made-up pieces that fill 300 bins exactly; best fit takes 326.
    rng = random.Random(1)
    pairs = [(rng.randint(500, 850), rng.randint(500, 850)) for _ in range(300)]
    assert len(pack_lengths([n for a, b in pairs for n in (a, b, 2048 - a - b)], 2048)) <= 314
    assert len(pack_lengths([10, 10], 10)) == 2


def test_curve_visits_neighbours():
    for sides in (2, 3):
        path = sorted(product(range(8), repeat=sides), key=lambda p: curve_position(p, 3))
        assert [curve_position(p, 3) for p in path] == list(range(8**sides))
        assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in zip(path, path[1:], strict=False))


def test_shards_are_even_and_compact(spark, odd_docs, tmp_path, monkeypatch):
    monkeypatch.setattr("rfmforge.llm.sharding.RUN_ROWS", 50)
    rng = random.Random(6)
    rows = [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.random()) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, x double")
    placed = hilbert_shards(docs, ["source", "x"], "doc_id")
    found = placed.toPandas()
    assert sorted(found["doc_id"]) == list(range(1003))
    sizes = found.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in found.groupby("shard"))
    spread = found.groupby("shard")["x"].agg(lambda v: v.max() - v.min())
    assert spread.mean() < 0.7
    write_shards(placed, str(tmp_path / "out"), files=8)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1003
    assert hilbert_shards(odd_docs, ["lang", "hash"], "doc_id").select(*odd_docs.columns, F.lit(1)).count() == odd_docs.count()
    assert hilbert_shards(docs.limit(0), ["source", "x"], "doc_id").count() == 0
