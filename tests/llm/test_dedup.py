import hashlib
import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from rfmforge.llm import components
from rfmforge.llm.components import connected_groups
from rfmforge.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rfmforge.llm.line_dedup import WORD_BITS, _marked, _shared_blocks, _similar_lines, drop_repeated_lines
from rfmforge.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates


def roots(nodes, links):
    """Smallest reachable node of each node, by plain union-find."""
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        x, y = top(a), top(b)
        up[max(x, y)] = min(x, y)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("few", [0, 100, 300_000])
def test_groups_of_paths_stars_and_loops(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 5000)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)] + [(None, 7)]
    found = {r["node"]: r["root"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None]
    expected = roots({n for link in real for n in link}, real)
    assert found.keys() == expected.keys()

    def groups(labels):
        return {frozenset(n for n in labels if labels[n] == root) for root in set(labels.values())}

    assert groups(found) == groups(expected)


def test_exact_duplicates(spark, odd_docs):
    rows = exact_duplicates(odd_docs, keep="largest").collect()
    texts = defaultdict(list)
    for r in odd_docs.collect():
        texts[r["text"] or ""].append(r["doc_id"])
    assert len(rows) == sum(map(len, texts.values()))
    found = sorted((str(r["doc_id"]), r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows)
    expected = sorted(
        (str(i), max((x for x in ids if x is not None), default=None), len(ids), i == max((x for x in ids if x is not None), default=None),
         hashlib.sha256(t.encode()).hexdigest())
        for t, ids in texts.items() for i in ids
    )
    assert found == expected
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(texts)
    assert {r["doc_id"]: r["text"] for r in kept.collect()}[0] is None
    assert exact_duplicates(odd_docs.limit(0)).count() == 0 == drop_exact_duplicates(odd_docs.limit(0)).count()


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(120)) for _ in range(12)]
    texts = []
    for t in base:
        words = t.split()
        for _ in range(12):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(words))] = "Z" + str(rng.randint(0, 9))
            texts.append(" ".join(changed))
    rows = [(i + 100, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.where("doc_id is not null").select("doc_id", "text"))
    all_rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    marks = {i: plain_fingerprint(t) for i, t in all_rows if t is None or len(t) < 50_000}
    marks |= {i: fingerprint(t.encode(), 3) % 2**64 for i, t in all_rows if i not in marks}
    ids = sorted(marks)
    links = [(a, b) for a in ids for b in ids if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    expected = roots(ids, links)
    assert len(set(expected.values())) < len(ids)
    found = near_duplicates(docs).collect()
    assert len(found) == len(all_rows)
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {i: (marks[i], expected[i]) for i in ids}
    assert sorted({r["doc_id"] for r in drop_near_duplicates(docs).collect()}) == sorted(set(expected.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_of_long_text_is_that_of_the_whole():
    text = " ".join(f"w{i % 977}" for i in range(400_000))
    counts = [0] * 64
    words = text.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(977)]
    # The shingles repeat every 977 words.
    whole, rest = divmod(len(words) - 2, 977)
    for i, h in enumerate(hashes):
        for b in range(64):
            counts[b] += (h >> b & 1) * (whole + (i < rest))
    assert fingerprint(text.encode(), 3) % 2**64 == sum(1 << b for b in range(64) if 2 * counts[b] > len(words) - 2)


def test_repeated_lines_keep_one_occurrence(spark, odd_docs):
    line = "the quick brown fox jumps over the lazy dog while seven wizards brew strange potions near an old stone bridge at midnight"
    docs = spark.createDataFrame(
        [
            (1, f"{line}\nfirst document ends with these own words"),
            (2, f"something else entirely stands in this line\n{line.upper()}!"),
            (3, f"ok\nok\n{line}\nok"),
            (4, None),
            (5, "short\nshort"),
        ],
        "doc_id long, text string",
    )
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_repeated_lines(docs).collect()}
    assert found == {
        1: (f"{line}\nfirst document ends with these own words", 0),
        2: ("something else entirely stands in this line", 1),
        3: ("ok\nok\nok", 1),
        4: (None, 0),
        5: ("short\nshort", 0),
    }
    cleaned = drop_repeated_lines(odd_docs)
    assert cleaned.columns == [*odd_docs.columns, "lines_removed"]
    assert cleaned.count() == odd_docs.count()
    assert drop_repeated_lines(odd_docs.limit(0)).count() == 0


def test_nearly_equal_lines_are_found(spark):
    rng = random.Random(8)
    rows, near = [], 0
    for i in range(60):
        words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(200)]
        changed = [*words]
        changed[50] = "changed"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r["lines_removed"] in (0, 1) and (r["lines_removed"] == 0 or r["doc_id"] % 2 == 1)
        near += r["lines_removed"]
    assert near > 40


def test_equal_lines_of_few_words_are_found(spark):
    lines = ["Terms and conditions", "この文章は空白のない長い一行です", "a b c d e"]
    rows = [(i, "\n".join([*lines, "Contents", f"Terms and condition{i}"]), i) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone long")
    found = {r["doc_id"]: r["text"].split("\n") for r in drop_repeated_lines(docs).collect()}
    own = {i: ["Contents", f"Terms and condition{i}"] for i in range(3)}
    assert found == {0: lines + own[0], 1: own[1], 2: own[2]}


def edits(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        row, above = [i], row
        for j, b in enumerate(y, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b)))
    return row[-1]


def test_comparing_with_first_lines_joins_what_all_pairs_join(spark):
    rng = random.Random(5)
    bases = ["".join(rng.choice("abcdef") for _ in range(12)) for _ in range(8)]
    texts = []
    for key in range(150):
        marks = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            marks[rng.randrange(12)] = rng.choice("abcdef")
        texts.append((key, 1000 - key, "".join(marks)))
    blocks = [rng.sample(texts, rng.randint(2, 20)) for _ in range(30)]
    shared = [(n, i, min(i for _, i, _ in block)) for n, block in enumerate(blocks) for _, i, _ in block]
    links = [(a, b) for block in blocks for a, _, x in block for b, _, y in block if a < b and edits(x, y) <= int(12 * 0.2)]
    found = _similar_lines(
        spark.createDataFrame(shared, "block long, id long, first long"),
        spark.createDataFrame(texts, "key long, id long, marks string").withColumn("print", F.lit(0).cast("long")),
        0.8,
    )
    keys = range(len(texts))
    expected = roots(keys, links)
    assert len(set(expected.values())) > 20
    assert roots(keys, [(r["a"], r["b"]) for r in found.collect()]) == expected


def test_lines_of_similarity_0_8_are_found(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(10, 100))]
        changed = [*words]
        allowed = len(words) // 5
        # Every third line has its changes spread evenly, which leaves the shortest runs of equal words.
        for n, at in enumerate(range(2, len(words), 5) if i % 3 == 0 else rng.sample(range(len(words)), allowed)):
            if n < allowed:
                changed[at] = f"new{n}" if i % 3 < 2 else ""
        changed = [w for w in changed if w]
        assert edits(words, changed) <= 0.2 * len(words)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    removed = {r["doc_id"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_removed = 1").collect()}
    assert all(i % 2 for i in removed)
    assert len(removed) >= 0.98 * 600


def test_lines_of_far_lengths_share_no_block(spark):
    sizes = [10, 11, 13, 40, 80, 90, 300]
    lines = spark.createDataFrame([(n << WORD_BITS | size, [1, 2, 3, 4, 5]) for n, size in enumerate(sizes)], "id long, longest array<int>")
    blocks = defaultdict(set)
    for r in _shared_blocks(lines, 0.8).collect():
        blocks[r["block"]].add(sizes[r["id"] >> WORD_BITS])
    assert {frozenset(b) for b in blocks.values()} == {frozenset({10, 11, 13}), frozenset({80, 90})}


def test_rows_a_join_needs_are_marked(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("x").alias("text"))
    marked = _marked(rows, rows.where("id is null or id % 7 = 0"), F.col("id"), F.col("text"))
    assert marked.columns == ["id", "text", "__wanted"]
    found = {r["id"] for r in marked.where("__wanted").collect()}
    needed = {None, *range(7, 20_000, 7)}
    assert found >= needed and len(found) < len(needed) + 100
    assert marked.count() == 20_000
