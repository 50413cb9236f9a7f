"""Find days whose news was never completely fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol
from tickertone.functions.timeparse import parse_published, utc_date
from tickertone.sources.news_pages import with_body


def _date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def covered_spans(pages: DataFrame) -> DataFrame:
    """The days for which each usable page holds all of its ticker's news.  Columns: ticker, first, last.

    The day of the request was not over yet.  A page as long as its limit may lack older news, so it covers only the
    days after that of its oldest article.
    """
    usable = with_body(pages.where(F.col("http_status") == 200)).where(F.col("_readable") & (F.col("_status") == "OK"))
    time = lambda element: parse_published(F.try_variant_get(element, "$.published_utc", "string"))
    full = F.coalesce(F.array_size("_results"), F.lit(0)) >= F.col("req_limit")
    complete_from = F.date_add(utc_date(F.array_min(F.transform("_results", time))), 1)
    first, last = _date(F.col("gte")), _date(F.col("lte"))
    spans = usable.select(
        clean_symbol(F.col("ticker")).alias("ticker"),
        # greatest and least skip nulls, which here must leave nothing covered.
        F.when(~full, first).when(first.isNotNull() & complete_from.isNotNull(), F.greatest(first, complete_from)).alias("first"),
        F.when(last.isNotNull(), F.least(last, F.date_sub(utc_date(F.col("fetched_ts")), 1))).alias("last"),
    )
    return spans.where(F.col("first") <= F.col("last"))


def plan_news_backfill(tickers: DataFrame, pages: DataFrame, first_day, last_day) -> DataFrame:
    """The requests that would fetch every day of the span that no page covers, one per unbroken run of days.

    Columns: ticker, gte, lte.
    """
    start, end = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    spans = covered_spans(pages).select("ticker", F.greatest("first", start).alias("first"), F.least("last", end).alias("last"))
    covered = spans.where(F.col("first") <= F.col("last")).select("ticker", F.explode(F.sequence("first", "last")).alias("day"))
    days = tickers.select("ticker").distinct().select("ticker", F.explode(F.sequence(start, end)).alias("day"))
    missing = days.join(covered.distinct(), ["ticker", "day"], "left_anti")
    # In an unbroken run, the day less its rank among the missing days stays the same.
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("day"))
    runs = missing.withColumn("_run", F.date_sub("day", rank))
    return runs.groupBy("ticker", "_run").agg(F.min("day").alias("gte"), F.max("day").alias("lte")).drop("_run")
