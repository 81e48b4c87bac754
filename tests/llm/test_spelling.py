import random
from collections import Counter

import pytest

from rfmforge.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts, ratio, min_count):
    kept = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in kept if one_edit_apart(w, v)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v.encode()), default=None)
        form[w] = best if best and kept[best] >= ratio * kept[w] else None
    rows = set()
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, kept[w], len(near[w]), kept.get(form[w])))
    return rows


# Made-up words of few letters, so that many are one edit apart.
def made_up_counts():
    rng = random.Random(5)
    words = {"".join(rng.choice("abcàÿ") for _ in range(rng.choice([1, 2, 4, 5, 6, 6, 7]))) for _ in range(900)}
    counts = {w: rng.choice([1, 2, 3, 20, 30, 200, 3000, 30_000]) for w in sorted(words)}
    return counts | {"x" * 5000: 2, "x" * 4999: 40, "aabb": 7, "aab": 90}


@pytest.mark.parametrize("filter_bytes", [64 << 20, 8 * 700])
def test_variants_equal_a_plain_search(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)  # small filters take several passes
    counts = made_up_counts()
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == plain(counts, 10, 2)


def test_words_are_runs_of_latin_letters(spark, odd_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([(90, "Élan ÉLAN naïveté_naïveté 1abcdefgh2 abc×def İstanbul", None, None, None)], odd_docs.schema))
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, 4).collect()}
    assert found.pop("x" * 70_000) == 1
    assert found == {"Élan": 2, "naïveté": 2, "abcdefgh": 1, "abc×def": 1, "stanbul": 1, "word": 30_000, "line": 2_000, "Ünïcödé": 1}
    assert Counter(spelling.count_words(docs, 7).columns) == Counter(["word", "n"])


def test_no_words_no_variants(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(empty).count() == 0
    alone = spelling.spelling_variants(spark.createDataFrame([("alone", 5), ("rare", 1), (None, 9)], "word string, n long"))
    assert [tuple(r) for r in alone.collect()] == [("alone", None, "alone", 5, 0, None)]
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, ratio=1)
