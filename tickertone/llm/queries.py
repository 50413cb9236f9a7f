"""The corpus operators applied to the landed tables, one function of (spark, base_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.llm import (
    backoff_lm, centroids, exact_dedup, importance, language, licenses, mixing, packing, sharding, simhash, toxicity, vector_dedup,
)
from tickertone.llm.frames import stored
from tickertone.sources.tables import table_path

SHARDS = [f"shard-{i:03d}" for i in range(128)]
TOXIC_FROM = 0.7


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def longer_first(size: Column) -> Column:
    """Favour long documents a little: they alone teach long-range context."""
    return F.floor(F.log2(size + 1)) + 1


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    docs = read(spark, base_dir, "documents")
    mixed = mixing.mix_sources(docs, mixing.cyclic_shares(docs), favour=longer_first)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences; a third of the labels is held out."""
    docs = read(spark, base_dir, "documents")
    labelled = docs.where(fold("doc_id", 3) != 1).select("doc_id", "text").join(
        read(spark, base_dir, "labels").select("doc_id", "toxic"), "doc_id"
    )
    scored = toxicity.score_toxicity(docs, labelled)
    return scored.select(
        F.col("id").alias("doc_id"), (fold("id", 3) == 1).alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"), "offending",
    )


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_dedup.vector_groups(read(spark, base_dir, "embeddings"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out."""
    docs = read(spark, base_dir, "documents")
    labelled = docs.where(fold("doc_id", 3) != 1)
    found = language.identify_language(docs, labelled, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.select(F.col("id").alias("doc_id"), (fold("id", 3) == 1).alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether it stays."""
    found = exact_dedup.exact_groups(read(spark, base_dir, "documents"))
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    return found.select("doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whole document as read back from its shard."""
    return sharding.shard_documents(read(spark, base_dir, "documents"), "doc_id", SHARDS)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in the packed sequences, with a checksum of its tokens."""
    docs = read(spark, base_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), ids_crc32=F.crc32("ids"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a language model; a seventh of the documents is held out."""
    scored = backoff_lm.score_texts(read(spark, base_dir, "documents"), fold("doc_id", 7) != 2)
    return scored.select(F.col("id").alias("doc_id"), (fold("id", 7) == 2).alias("held_out"), *scored.columns[1:])


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the rank of those drawn by it."""
    found = importance.resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named in every document, with the places of the common phrases."""
    found = licenses.scan_licenses(read(spark, base_dir, "documents").select("doc_id", "text"))
    places, common = F.col("phrases_found.start"), F.col("phrases_found.label")
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    certainty = F.concat(F.col("detections.certainty"), F.transform("phrases_found", lambda place: F.lit(0.7).cast("double")))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(common).alias("base_labels"), labels(F.concat(common, F.col("detections.label"))).alias("labels"),
        F.coalesce(F.array_max(certainty), F.lit(0.0)).alias("score"), "detections",
    )


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with its distance, the inertia and a digest of the centroid."""
    found = centroids.cluster_vectors(read(spark, base_dir, "embeddings"))
    vectors = stored(found.vectors)
    texts = F.array(*[F.lit(",".join(map(str, centroid))) for centroid in found.centroids.tolist()] or [F.lit("")])
    sums = vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row per cluster
    sums = sums.select("*", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))).alias("inertia"))
    return vectors.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.get(texts, F.col("cluster")), 256).alias("centroid_sha256"),
    )
