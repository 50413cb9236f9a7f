import os

import pytest
from pyspark.sql import types as T

# Documents with columns that the operators also use for their results.
SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("kept", T.StringType()), T.StructField("size", T.StringType()),
    T.StructField("row", T.StringType()), T.StructField("score", T.StringType()),
])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text, lang, source); the other columns hold marks that must survive or be replaced."""

    def make(rows):
        return spark.createDataFrame([(*row, "k", "s", "r", "x") for row in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def vocabulary():
    return os.environ["TOKENIZER_DIR"]


# Made up for the tests: texts that are null, empty, blank, repeated, long, or hold odd characters.
ODD = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \t\n ", "en", "a"), (4, "one  two\nthree", "en", "a"),
    (5, "one two three", "en", "b"), (6, "one two three", None, "b"), (6, "one two three", None, "b"),
    (7, "ONE TWO THREE", "en", None), (8, "été \U0001f600 <|endoftext|> </s>", "fr", "b"), (9, "word " * 30_000, "en", "a"),
    (10, "word " * 30_000 + "end", "en", "a"), (11, "x" * 50_000, "en", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
