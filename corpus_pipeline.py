"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents that the one before kept, and the
folder of tables, and returns what it keeps, with the columns of ``documents``; the
last returns the documents' token pieces with their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.llm import decontaminate, exact_dedup, language_id, packing, queries, simhash
from rfmforge.sources.workspace import materialize

#: A text whose likeliest language has less than this share of its words is in no language.
LEAST_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the languages that the table's own labels teach.

    Texts without a letter go, NULL and empty ones included.  If no document
    has a language, nothing can be told apart and all stay.
    """
    tagger = language_id.fit(docs)
    if not tagger.languages:
        return docs
    # Predictions go with id and text, as ids can be missing or repeated.
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("body"))
    found = language_id.predict_language(docs.select(row.alias("row"), "text"), tagger, id_col="row")
    unknown = found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_SHARE)).select(F.col("row.id").alias("__id"), F.col("row.body").alias("__body"))
    unknown = materialize(unknown.distinct(), "no-language")
    return docs.join(unknown, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__body")), "left_anti")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each different text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in three bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items; mostly copied ones go as a whole."""
    return decontaminate.remove_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces, packed into sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
