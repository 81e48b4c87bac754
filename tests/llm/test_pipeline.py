import os
import zipfile

import corpus_pipeline
from rfmforge.llm import license_scan

# Sentences made up for the test.
ENGLISH = "the cat sat on the mat and looked at the old man in the garden"
GERMAN = "der Hund lief durch den Garten und sah die alte Frau auf der Bank"


def test_language_stage_removes_rows_not_ids(spark):
    rows = [(i, f"{text} {i}", lang) for i, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    rows += [(None, ENGLISH, None), (None, "12 34 ...", None), (None, None, None), (3, "???", None), (50, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(text for _, text, _ in rows if text and any(map(str.isalpha, text)))


def test_pipeline_packs_each_different_text_once(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    pieces = corpus_pipeline.run(spark, tables).collect()
    kept = {r["doc_id"] for r in pieces}
    assert 0 < len(kept) == len({texts[i] for i in kept})
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048

    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_licence_texts_are_found_in_an_archive(tmp_path, monkeypatch):
    folder = os.path.join(os.path.dirname(license_scan.__file__), "licenses")
    with zipfile.ZipFile(tmp_path / "library.zip", "w") as archive:
        for name in os.listdir(folder):
            archive.write(os.path.join(folder, name), f"rfmforge/llm/licenses/{name}")
    monkeypatch.setattr(license_scan.resources, "files", lambda package: zipfile.Path(tmp_path / "library.zip", package.replace(".", "/") + "/"))
    assert any("Permission is hereby granted" in text and len(text) > 900 for text in license_scan.common_licenses()["MIT"])
