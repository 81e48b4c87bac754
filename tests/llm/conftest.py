import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def importable_in_workers(spark):
    """Python workers import the library from this checkout."""
    sys.path.insert(0, ROOT)
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, known) if p)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


# Texts made up for the tests: odd ones that every operator has to take.
ODD_TEXTS = [None, "", " \n\t ", "...", "a", "Ünïcödé ﬁ İ ß 日本語 🙂", "x" * 70_000, "word " * 30_000, "line\n" * 2_000, "A b C\r\n\x00 d e"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts, two rows repeated as they are, a row without an id, and columns that operators use inside."""
    rows = [(i, t, "en", i, "c") for i, t in enumerate(ODD_TEXTS)] + [(4, "a", "en", 4, "c"), (3, "...", "en", 3, "c"), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, hash long, row string").repartition(3)
