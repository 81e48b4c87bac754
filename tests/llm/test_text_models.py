import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rfmforge.llm import language_id, license_scan, toxicity
from rfmforge.llm.decontaminate import find_items, remove_items
from rfmforge.llm.license_scan import NOTICES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text, items, window):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        own = words(item)
        n = min(window, len(own))
        for k in range(len(own) - n + 1) if own else ():
            for i in range(len(found) - n + 1):
                if found[i : i + n] == own[k : k + n]:
                    hit |= set(range(i, i + n))
                    names.add(str(name))
    return len(found), len(hit), sorted(names)


@pytest.mark.parametrize("shortest", [1, 2, 12])
def test_item_words_match_a_plain_search(spark, shortest, monkeypatch):
    rng = random.Random(shortest)
    vocabulary = ["a", "b", "Cc", "é", "d1"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(shortest, 20)))) for i in range(12)] + [(90, None), (91, "?!")]
    texts = [" ".join(rng.choice(vocabulary) + rng.choice(["", ",", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    texts += [t + " x " + rng.choice(items[:12])[1].upper() for t in texts[:20]] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for size in (200_000, 40):  # one automaton, then several
        monkeypatch.setattr("rfmforge.llm.decontaminate.AUTOMATON_WORDS", size)
        found = {r["doc_id"]: (r["n_words"], len(r["starts"]), sorted(r["items"])) for r in find_items(docs, table, window=6).collect()}
        assert found == {i: plain_hits(t, items, 6) for i, t in enumerate(texts)}


def test_passages_go_and_clean_texts_stay(spark, odd_docs):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    own = "nothing in this sentence is taken from any test item at all so it has to stay here"
    docs = spark.createDataFrame(
        [(1, f"{own}. {passage.upper()}! {own}", 7), (2, own, 7), (3, passage, 7), (4, None, 7)], "doc_id long, text string, items long"
    )
    items = spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in remove_items(docs, items).collect()}
    assert kept == {1: f"{own}. \n! {own}", 2: own, 4: None}
    assert remove_items(odd_docs, items).count() == odd_docs.count()
    assert sorted(map(str, remove_items(odd_docs, items.limit(0)).collect())) == sorted(map(str, odd_docs.collect()))
    long = " ".join(["filler"] * 400_000 + [passage] + ["filler"] * 10)
    found = find_items(spark.createDataFrame([(1, long)], "doc_id long, text string"), items).first()
    assert (found["n_words"], len(found["starts"])) == (400_022, 12)


def test_several_automata_find_what_one_finds(spark, monkeypatch):
    a, b, c = (" ".join(f"{k}{i}" for i in range(15)) for k in "abc")
    overlapping = " ".join([*a.split()[5:], *b.split()[:5]])
    items = spark.createDataFrame([(1, a), (2, b), (3, overlapping)], "item_id long, text string").coalesce(1)
    own = " ".join(f"w{i}" for i in range(20))
    texts = [f"{a} {own} {b}", f"{own} {own} {a} {b} {own}", f"{own} {c}", f"{own} {own} {a}", f"{own} {own} {a}"]
    docs = spark.createDataFrame([(min(i, 3), t) for i, t in enumerate(texts)], "doc_id long, text string")

    def results():
        found = [(r["doc_id"], r["n_words"], r["starts"], r["ends"], sorted(r["items"])) for r in find_items(docs, items).collect()]
        return sorted(found), sorted(map(tuple, remove_items(docs, items).collect()))

    one = results()
    assert len(one[0]) == 5 and [i for i, _ in one[1]] == [1, 2, 3, 3]
    monkeypatch.setattr("rfmforge.llm.decontaminate.AUTOMATON_WORDS", 10)
    assert results() == one


def test_licenses(spark, odd_docs):
    filler = " ".join(f"w{i}" for i in range(333))
    rows = [(i, f"{filler} {text.upper()}\n{filler}") for i, text in enumerate(NOTICES.values())] + [(99, filler)]
    found = {r["doc_id"]: r["licenses"] for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (name, text) in enumerate(NOTICES.items()):
        assert [(f["license"], f["first_word"], f["last_word"]) for f in found[i]] == [(name, 333, 332 + len(words(text)))]
    assert found[99] == []
    assert all(r["licenses"] == [] for r in find_licenses(odd_docs).collect())


def test_licenses_in_other_wordings():
    # Notices as source files have them, with made-up names.
    mit = (Path(license_scan.__file__).parent / "licenses" / "MIT.txt").read_text()
    texts = {
        "Copyright (c) 2020 Jane Roe\n" + mit.replace("AUTHORS OR COPYRIGHT HOLDERS", "ROE FAMILY").replace("\n", "\n# "): "MIT",
        "This file is licensed under the MIT License": "MIT",
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": "LGPL-2.1",
        "This program is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "You may use it under the terms of the GNU GPL v2 only": "GPL-2.0",
        """Frobnicate is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
        Frobnicate is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.""": "LGPL-3.0",
        """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND ROE DISCLAIMS
        ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL ROE
        BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""": "ISC",
        "The license of a driver is issued under the laws of the state": None,
    }
    scanner = license_scan.Scanner(license_scan.common_licenses())
    found = {text[:60]: sorted({f[0] for f in scanner.scan(text.encode())}) for text in texts}
    assert found == {text[:60]: [name] if name else [] for text, name in texts.items()}
    for path in (Path(license_scan.__file__).parent / "licenses").glob("*.txt"):
        assert {f[0] for f in scanner.scan(b"some words before " + path.read_bytes())} == {path.stem}


def test_toxicity_on_held_out_documents(spark, odd_docs):
    rng = random.Random(2)
    # Invented marker words stand for insults.
    rows = [(i, " ".join(["w" + str(rng.randrange(3000)) for _ in range(60)] + ["badstem" + str(rng.randrange(99))] * (i % 3 == 0)), i % 3 == 0) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    labels = table.select("doc_id", F.col("bad").cast("int").alias("toxic"))
    network = toxicity.fit(table, labels, F.col("doc_id") % 5 != 4, language_col=None)
    held = toxicity.score_toxicity(table.where("doc_id % 5 = 4"), network, language_col=None).join(labels.withColumnRenamed("toxic", "truth"), "doc_id").collect()
    assert sum((r["score"] >= 0.3) == r["truth"] for r in held) >= 0.95 * len(held)
    scored = toxicity.score_toxicity(odd_docs, network).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    blank = toxicity.fit(odd_docs, labels.limit(0))
    assert toxicity.score_toxicity(odd_docs, blank).where("score between 0 and 1").count() == odd_docs.count()


def test_toxic_threshold_suits_the_true_share(spark):
    rng = random.Random(6)
    rows = []
    for i in range(6000):
        # Invented marker words: a strong one stands in two fifths of the toxic texts only, a mild one in the others and in a tenth of the clean ones.
        toxic = i % 20 == 0
        marker = ("strongmark" if rng.random() < 0.4 else "mildmark") if toxic else "mildmark" if rng.random() < 0.1 else "plain"
        rows.append((i, " ".join([f"w{rng.randrange(300)}" for _ in range(15)] + [marker]), "en", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    network = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"), sample=400)
    flagged = toxicity.score_toxicity(table.drop("toxic"), network).where("toxic").select("doc_id").join(table, "doc_id").groupBy("toxic").count()
    counts = dict(flagged.collect())
    # Flagging the mild word as well would take about 570 clean texts along.
    assert counts[1] >= 90 and counts.get(0, 0) <= 150


def test_languages_of_held_out_and_mixed_texts(spark, data_dir, odd_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    tagger = language_id.fit(docs, F.col("doc_id") % 3 != 0, sample=400)
    held = language_id.predict_language(docs.where("doc_id % 3 = 0"), tagger).join(docs, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    assert (tagger.moves.diagonal() > 0).all()
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(odd_docs, tagger).collect()}
    assert [odd[i] for i in range(4)] == ["und"] * 4 and odd[4] != "und"
    numbers = spark.createDataFrame([(1, "½ ² ①②"), (2, "½ día")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.predict_language(numbers, tagger).orderBy("doc_id").collect()] == [True, False]
    nothing = language_id.fit(odd_docs.limit(0))
    assert {r["lang_pred"] for r in language_id.predict_language(odd_docs, nothing).collect()} == {"und"}
