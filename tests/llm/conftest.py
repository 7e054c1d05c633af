import pytest

from tests.conftest import data_root, odd, sf001, spark

# Texts with odd content, made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two\tthree\x0bfour\r\nfive", "é ü   x", "same line\n" * 40,
    "word " * 500, "x" * 5000, "The cat sat on the mat. " * 30, "The cat sat on the mat. " * 30,
    "  The cat  sat on the mat. " * 30, "퟿ \U0001f600 ok", "MIT License\nGNU General  Public License v3",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with null, empty, repeated and very long texts, and columns whose names operators use themselves."""
    rows = [(i, t, "n", 1) for i, t in enumerate(ODD_TEXTS)] + [(3, "\n\n", "n", 1), (99, "lang " * 60_000, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, start int").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")
