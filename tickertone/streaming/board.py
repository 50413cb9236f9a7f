"""A live board of every ticker's newest articles.

Corrections can move an article or take it away from a ticker, and then an
older one must come back.  Each ticker's board therefore keeps a reserve
behind the places it shows.  Only a board whose reserve runs out is built again
from the table of all articles, so most micro-batches never read history.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.text import clean_symbol_array
from tickertone.functions.timeparse import parse_published
from tickertone.operators.articles import mentions
from tickertone.params import DEFAULT_NEWS_LIMIT
from tickertone.streaming.queries import start_batches
from tickertone.streaming.tables import BATCH, read_upsert_table, write_batch

# Places kept for each one shown.
RESERVE = 5

_PLACES = T.ArrayType(T.StructType([T.StructField("age", T.LongType()), T.StructField("article_id", T.StringType())]))
ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("published_ts", T.TimestampType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
    ]
)
# ``newest`` starts with the smallest age, that is the latest article; ``whole`` says that the ticker has no other article.
BOARDS = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("newest", _PLACES), T.StructField("whole", T.BooleanType())]
)


def _newest(articles: DataFrame, places: int) -> DataFrame:
    """Up to ``places`` newest articles per ticker, in order.  Columns: ticker, found.

    The limit on row_number is applied before the shuffle too, so no ticker's articles ever meet in one task.
    """
    timed = mentions(articles.where(F.col("published_ts").isNotNull()))
    place = F.struct((-F.unix_micros("published_ts")).alias("age"), "article_id")
    ranked = timed.select("ticker", place.alias("place")).withColumn(
        "_n", F.row_number().over(Window.partitionBy("ticker").orderBy("place"))
    )
    return ranked.where(F.col("_n") <= places).groupBy("ticker").agg(F.array_sort(F.collect_list("place")).alias("found"))


def _board(places: Column, whole: Column, kept: int) -> list[Column]:
    return [F.slice(places, 1, kept).alias("newest"), (whole & (F.size(places) <= kept)).alias("whole")]


def changed_boards(boards: DataFrame, changed: DataFrame, kept: int) -> DataFrame:
    """The boards that ``changed`` articles leave or enter, with the change made.

    A board that isn't whole says nothing of articles behind its last place, so newcomers enter only before that.
    """
    ids = changed.select("article_id")
    held = boards.select("ticker", F.explode("newest.article_id").alias("article_id")).join(ids, "article_id")
    gone = held.groupBy("ticker").agg(F.collect_set("article_id").alias("gone"))
    both = boards.join(gone, "ticker", "left").join(_newest(changed, kept + 1), "ticker", "full")
    none = F.array().cast(_PLACES)
    old, whole = F.coalesce("newest", none), F.coalesce("whole", F.lit(True))
    last = F.try_element_at(old, F.lit(-1))
    stay = F.filter(old, lambda place: ~F.array_contains(F.coalesce("gone", F.array().cast("array<string>")), place.article_id))
    enter = F.filter(F.coalesce("found", none), lambda place: whole | F.coalesce(place <= last, F.lit(False)))
    touched = both.where(F.col("gone").isNotNull() | F.col("found").isNotNull())
    merged = touched.select("ticker", F.array_sort(F.concat(stay, enter)).alias("places"), whole.alias("was_whole"))
    return merged.select("ticker", *_board(F.col("places"), F.col("was_whole"), kept))


def start_latest_n(
    feed: DataFrame, folder: str, checkpoint: str, news_limit: int = DEFAULT_NEWS_LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Keep the board of every ticker in ``folder`` while deliveries arrive in any order.

    The stream's state holds each article's latest delivery, so older ones and repeats change nothing.  A batch
    replayed after a restart reads the tables as of the batches before it and writes the same rows.
    """
    spark = feed.sparkSession
    kept = news_limit * RESERVE
    articles_dir, drafts_dir, boards_dir = (os.path.join(folder, name) for name in ("articles", "drafts", "boards"))
    latest = feed.groupBy("article_id").agg(F.max_by(F.struct("published_utc", "tickers"), "received_ts").alias("_d"))
    current = latest.select(
        "article_id", parse_published(F.col("_d.published_utc")).alias("published_ts"),
        clean_symbol_array(F.col("_d.tickers")).alias("tickers"),
    )

    def written(path: str, schema: T.StructType, batch_id: int) -> DataFrame:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(path)
        return rows.where(F.col(BATCH) == batch_id).drop(BATCH)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, articles_dir)
        boards = read_upsert_table(spark, boards_dir, ["ticker"], BOARDS, before_batch=batch_id)
        write_batch(changed_boards(boards, written(articles_dir, ARTICLES, batch_id), kept), batch_id, drafts_dir)
        drafts = written(drafts_dir, BOARDS, batch_id)
        short = ~F.col("whole") & (F.size("newest") < news_limit)
        if not drafts.where(short).isEmpty():
            history = read_upsert_table(spark, articles_dir, ["article_id"], ARTICLES, before_batch=batch_id + 1)
            # One row per board to rebuild, so only these tickers' articles are ranked.
            wanted = drafts.where(short).select("ticker")
            named = mentions(history).join(wanted, "ticker", "left_semi")
            rebuilt = _newest(named.withColumn("tickers", F.array("ticker")).drop("ticker"), kept + 1)
            rebuilt = wanted.join(rebuilt, "ticker", "left").select(
                "ticker", *_board(F.coalesce("found", F.array().cast(_PLACES)), F.lit(True), kept)
            )
            drafts = drafts.where(~short).unionByName(rebuilt)
        write_batch(drafts, batch_id, boards_dir)

    return start_batches(current, "latest_n", checkpoint, on_batch, "update", available_now)


def read_latest_n(spark: SparkSession, folder: str, news_limit: int = DEFAULT_NEWS_LIMIT) -> DataFrame:
    """The board as rows.  Columns: ticker, position, article_id, published_ts."""
    boards = read_upsert_table(spark, os.path.join(folder, "boards"), ["ticker"], BOARDS)
    rows = boards.select("ticker", F.posexplode(F.slice("newest", 1, news_limit)).alias("_i", "_place"))
    return rows.select(
        "ticker", (F.col("_i") + 1).alias("position"), "_place.article_id",
        F.timestamp_micros(-F.col("_place.age")).alias("published_ts"),
    )
