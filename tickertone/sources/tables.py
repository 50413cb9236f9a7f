"""Read the landed tables with declared schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table by name from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def feed_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_articles")


def news_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "news_pages")


def model_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_replies")


def analysis_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "analysis_runs")


def watch_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watch_entries")
