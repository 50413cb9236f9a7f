"""Select each ticker's recent articles from the current-articles table.

The order of steps follows the job's rules: the newest-N limit is applied
before incomplete articles are dropped, so a ticker can end with fewer than N
articles even when more news exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol_array, is_present
from tickertone.functions.timeparse import parse_published
from tickertone.operators.sizing import broadcast_if_bounded, checked_broadcast
from tickertone.params import RunParams

UNKNOWN = "Unknown"

# What choosing articles needs; their text is fetched for the chosen ones only.
CHOICE_FIELDS = ("received_ts", "published_utc", "tickers")
ARTICLE_FIELDS = ("published_utc", "title", "description", "author", "article_url", "publisher", "tickers")


def newest_first(*partition_cols: str) -> Window:
    """Per-ticker order: newest publication first, equal times by article id."""
    return Window.partitionBy(*partition_cols).orderBy(F.col("published_ts").desc(), F.col("article_id").asc())


def mentions(articles: DataFrame) -> DataFrame:
    """One row per article and distinct cleaned ticker it names (column ``ticker``)."""
    return articles.withColumn("ticker", F.explode(clean_symbol_array(F.col("tickers")))).drop("tickers")


def _flat(articles: DataFrame) -> DataFrame:
    """Flatten the publisher name to ``source`` and type the publication time."""
    return articles.select(
        "article_id",
        "published_utc",
        "title",
        "description",
        "author",
        "article_url",
        F.col("publisher.name").alias("source"),
        "tickers",
        parse_published(F.col("published_utc")).alias("published_ts"),
    )


def in_window(articles: DataFrame, params: RunParams) -> DataFrame:
    """Keep rows whose published_ts falls on the run date or the lookback dates before it."""
    start, end = params.window
    return articles.where((F.col("published_ts") >= F.lit(start)) & (F.col("published_ts") < F.lit(end)))


def ticker_filter(current: DataFrame, tickers: DataFrame) -> DataFrame:
    """Articles naming a watchlist ticker; an article counts once per ticker it names.

    Columns: ticker, article_id.
    """
    small, _ = checked_broadcast(tickers.select("ticker"))
    return mentions(current.select("article_id", "tickers")).join(small, "ticker").select("ticker", "article_id")


def lookback_filter(current: DataFrame, params: RunParams) -> DataFrame:
    """Articles published within the run's lookback window.  Columns: article_id, published_ts."""
    timed = current.select("article_id", parse_published(F.col("published_utc")).alias("published_ts"))
    return in_window(timed, params)


def normalize_articles(current: DataFrame) -> DataFrame:
    """The seven-field article per ticker with the documented defaults.

    Null title, description, published_utc and article_url become ''; null
    author and publisher name become 'Unknown'.  Columns: ticker, article_id,
    title, description, author, published_utc, article_url, source.
    """
    flat = mentions(_flat(current))
    return flat.select(
        "ticker",
        "article_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("author", F.lit(UNKNOWN)).alias("author"),
        F.coalesce("published_utc", F.lit("")).alias("published_utc"),
        F.coalesce("article_url", F.lit("")).alias("article_url"),
        F.coalesce("source", F.lit(UNKNOWN)).alias("source"),
    )


def drop_incomplete(articles: DataFrame) -> DataFrame:
    """Drop rows whose title or description is null or ''; white space alone stays."""
    return articles.where(is_present(F.col("title")) & is_present(F.col("description")))


def latest_n(current: DataFrame, news_limit: int) -> DataFrame:
    """Each ticker's ``news_limit`` newest articles over the whole feed, incomplete ones kept.

    ``row_number() <= n`` lets Spark place a partial per-group limit before
    the shuffle, so a very popular ticker sends at most n rows per map task.
    Columns: ticker, position, article_id, published_ts.
    """
    timed = current.select(
        "article_id", "tickers", parse_published(F.col("published_utc")).alias("published_ts")
    )
    timed = mentions(timed).where(
        F.col("published_ts").isNotNull()
    )
    ranked = timed.withColumn("position", F.row_number().over(newest_first("ticker")))
    return ranked.where(F.col("position") <= news_limit).select("ticker", "position", "article_id", "published_ts")


def flag_complete(articles: DataFrame) -> DataFrame:
    """Replace title and description by ``_complete``, which says that both are there, so no text has to be shuffled."""
    complete = is_present(F.col("title")) & is_present(F.col("description"))
    return articles.withColumn("_complete", complete).drop("title", "description")


def with_text(chosen: DataFrame, texts: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Fetch the text of chosen articles and drop incomplete ones.

    ``chosen`` has article_id, received_ts, position, published_ts and
    ``keys``; ``texts`` is the feed or a current-articles table.  Columns:
    *keys, article_id, position, published_ts, published_utc, title,
    description, author, source, article_url.
    """
    found = texts.select(
        "article_id",
        "received_ts",
        "published_utc",
        "title",
        "description",
        F.coalesce("author", F.lit(UNKNOWN)).alias("author"),
        F.coalesce("publisher.name", F.lit(UNKNOWN)).alias("source"),
        "article_url",
    ).join(chosen, ["article_id", "received_ts"])
    # The feed can hold exact copies of a delivery.
    return drop_incomplete(found.dropDuplicates([*keys, "article_id"])).select(
        *keys, "article_id", "position", "published_ts", "published_utc", "title", "description", "author", "source", "article_url"
    )


def select_news(
    current: DataFrame, texts: DataFrame, tickers: DataFrame, params: RunParams, tickers_rows: int | None = None
) -> DataFrame:
    """Each watchlist ticker's newest articles in the lookback window.

    Window filter, then ticker match, then the newest-N limit per ticker, then
    the incomplete-article drop (leaving gaps in position).  ``current`` needs
    article_id and ``CHOICE_FIELDS`` only; the text comes from ``texts``, as in
    ``with_text``, whose columns are returned.  ``tickers_rows``, when known,
    is the watchlist's counted size and saves counting it again.
    """
    if tickers_rows is None:
        small, tickers_rows = checked_broadcast(tickers.select("ticker"))
    else:
        small = broadcast_if_bounded(tickers.select("ticker"), tickers_rows)
    timed = current.select("article_id", "received_ts", "tickers", parse_published(F.col("published_utc")).alias("published_ts"))
    matched = mentions(in_window(timed, params)).join(small, "ticker")
    ranked = matched.withColumn("position", F.row_number().over(newest_first("ticker")))
    chosen = ranked.where(F.col("position") <= params.news_limit)
    return with_text(broadcast_if_bounded(chosen, tickers_rows * params.news_limit), texts)


def news_by_ticker(selected: DataFrame, tickers: DataFrame) -> DataFrame:
    """Nest each ticker's selected articles, by position, into one array.

    Tickers without articles get an empty array.  The array holds at most
    news_limit entries.  Columns: ticker, articles.
    """
    fields = ("article_id", "title", "description", "author", "published_utc", "article_url", "source")
    nested = selected.groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("position", *fields))).alias("_items")
    )
    articles = F.transform(F.col("_items"), lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    empty = F.array().cast(
        "array<struct<article_id:string,title:string,description:string,author:string,"
        "published_utc:string,article_url:string,source:string>>"
    )
    return (
        tickers.select("ticker")
        .join(nested, "ticker", "left")
        .select("ticker", F.coalesce(articles, empty).alias("articles"))
    )
