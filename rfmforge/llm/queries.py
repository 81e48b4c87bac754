"""The operators applied to whole ``documents`` and ``benchmark`` tables.

Each query takes a session and a folder of Parquet tables.  Results name rows
by ``doc_id`` and carry digests of what the operator found, so that two runs
can be compared without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontaminate, exact_dedup, jaccard_join, language_id, license_scan, line_dedup, packing, sharding, simhash, token_alignment,
    token_counts, toxicity,
)

TOXIC_FROM = 0.3
TOKEN_LIMIT = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, the latest copy staying."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a quarter of the labels held out to test the classifier."""
    docs = _table(spark, folder, "documents")
    _, scored = toxicity.fit_and_score(docs, _table(spark, folder, "labels"), _fold(4) != 2)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", predicted.alias("predicted"), "threshold", "toxic")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with a third of the known languages held out to test the tagger."""
    docs = _table(spark, folder, "documents")
    found = language_id.predict_language(docs, language_id.fit(docs, _fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    found = decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hits = F.size("starts").cast("long")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a short context."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after repeated lines are reduced to one occurrence."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "lines_removed", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packing.pack(pieces)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices inside every document, with their places."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight equally long shards of the documents, near in language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"
    )
    placed = sharding.hilbert_shards(docs, ["lang", "source", "size"], order_by="doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's byte-level tokens correspond to its word-piece tokens."""
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligned, _ = token_alignment.token_links(_table(spark, folder, "documents"), *files)
    return aligned


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have nine tenths of their three-word shingles in common."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), size=3, percent=90)
