"""Turn raw documents into packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, as stored Parquet, and
returns those it keeps with the same columns; the last returns the packed
pieces with their tokens.  Columns beyond those of documents pass through
unchanged, whatever their names.  Null and empty texts have no language and are
dropped by the first stage; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import exact_dedup, language, mixing, packing, simhash
from tickertone.llm.frames import stored, without
from tickertone.llm.queries import longer_first, read, tokenizer_file

# A text whose best language gets less than this share of the probability is in no known language.
SURE_LANGUAGE = 0.5


# What the operators read; they add results under names of their own.
READ = ("doc_id", "text", "source")


def wrapped(docs: DataFrame) -> DataFrame:
    """The documents with all columns that no operator reads in one, so that results cannot replace them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in READ]
    return docs.select(*READ, F.struct(F.lit(0).alias("_"), *others).alias("other_columns"))


def unwrapped(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Wrapped rows with the columns of ``docs``."""
    return rows.select(*[F.col(name) if name in READ else F.col("other_columns")[name].alias(name) for name in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that is known for sure."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    digest = F.sha2("text", 256)  # ids may repeat or be null, and only the text decides
    found = language.identify_language(docs.select(digest.alias("doc_id"), "text"), docs, vocabulary)
    return without(docs, digest, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < SURE_LANGUAGE)))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return unwrapped(exact_dedup.exact_groups(wrapped(docs)).where("kept"), docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    rows = wrapped(docs)
    mixed = mixing.mix_sources(rows, mixing.cyclic_shares(docs), favour=longer_first)
    return unwrapped(mixing.repeat_copies(mixed, rows.columns), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_distinct),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
