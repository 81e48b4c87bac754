import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmforge.llm import jaccard_join
from rfmforge.llm.jaccard_join import shingles, similar_documents


def plain_set(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    return runs or ({tuple(words)} if words else set())


def plain_groups(rows, size, percent):
    """Smallest reachable id of each row, comparing all pairs."""
    sets = {i: plain_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), top(i)) for i in ids}


# Made-up texts: a cloud of changed copies around one text, chains that drift away, and a passage in unlike texts.
def made_up_texts():
    rng = random.Random(11)
    pool = [f"w{i}" for i in range(3000)]

    def changed(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = rng.choice(pool)
        return words

    texts, first, passage = [], rng.choices(pool, k=120), rng.choices(pool, k=60)
    texts += [changed(first, rng.randint(0, 5)) for _ in range(150)]
    for _ in range(12):
        link = rng.choices(pool, k=rng.choice([20, 65, 300]))
        for _ in range(8):
            texts.append(link)
            link = changed(link, max(1, len(link) // 60))
    texts += [rng.choices(pool, k=30) + passage + rng.choices(pool, k=30) for _ in range(60)]
    texts += [texts[0]] * 20 + [["one"], ["ONE"], ["one", "two"], ["one", "two"], ["a"] * 50, ["a"] * 9]
    return [(i, rng.choice([" ", "  ", "\n"]).join(t)) for i, t in enumerate(texts)] + [(9000, None), (9001, ""), (9002, " \t")]


@pytest.mark.parametrize(("size", "percent", "chunk", "sent"), [(3, 90, 500, 1_000_000), (3, 90, 40, 0), (5, 80, 500, 1_000_000)])
def test_groups_equal_a_search_over_all_pairs(spark, monkeypatch, size, percent, chunk, sent):
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", sent)
    rows = made_up_texts()
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size, percent).collect()
    assert len(found) == len(rows)
    expected = plain_groups(rows, size, percent)
    assert {tuple(r) for r in found} == expected
    assert 20 < len({r[2] for r in expected}) < len(rows) - 100


@pytest.mark.parametrize("percent", [90, 97, 100])
def test_similar_sets_have_a_part_in_common(percent):
    rng = np.random.default_rng(2)
    for n in [*range(1, 60), 100, 333, 5000]:
        for bits in (64, 40, 33):  # fewer bits leave most parts empty
            pool = rng.permutation(np.unique(rng.integers(0, (1 << bits) - 1, 2 * n + 20, dtype=np.uint64)))
            for added in {0, n * (100 - percent) // percent, n * (100 - percent) // percent // 2}:
                gone = 0
                while 100 * (n - gone - 1) >= percent * (n + added) and n - gone > 1:
                    gone += 1
                a, b = np.sort(pool[:n]), np.sort(pool[gone : n + added])
                assert 100 * (n - gone) >= percent * (n + added)
                assert np.intersect1d(jaccard_join._parts(a, percent), jaccard_join._parts(b, percent)).size


def test_unlike_texts_with_common_shingles_do_not_meet(spark):
    # Made-up texts of thirty words, so that most have some shingle in common with others.
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123", k=150)) for _ in range(300)]
    rows = [*enumerate(texts), (300, texts[0] + " z")]
    docs = spark.createDataFrame(rows, "id long, text string").select("id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))
    profiles = jaccard_join._profiles(docs, 3, 90)
    met = jaccard_join._shared_shingles(profiles, 90).select("key").distinct().join(profiles, "key").select("id")
    assert {r["id"] for r in met.collect()} == {0, 300}


def test_odd_rows(spark, odd_docs):
    found = sorted(map(str, similar_documents(odd_docs).collect()))
    assert len(found) == odd_docs.count()
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(odd_docs).collect()}
    assert rows[0] == (0, 0) and rows[2] == (0, 2) and rows[4] == (1, 4) and rows[None] == (1, None)
    assert similar_documents(odd_docs.limit(0)).count() == 0


def test_shingles_of_long_texts_do_not_depend_on_blocks():
    text = ("Ab cd\tEF gh " * 100_000).encode()
    assert len(shingles(text, 3)) == 4
    assert len(shingles(b"x" * 3_000_000, 3)) == 1
