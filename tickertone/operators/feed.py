"""The landed news feed: current articles, defects, redeliveries and late arrivals.

The feed holds one row per delivery.  An article can be delivered again later
(a larger received_ts) with changed fields, and exact copies of a delivery
occur.  Every grouping here has a map-side partial step, so an article
delivered millions of times still reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol_array, is_present
from tickertone.functions.timeparse import hours_between, parse_published

FEED_COLUMNS = (
    "published_utc",
    "title",
    "description",
    "author",
    "article_url",
    "publisher",
    "tickers",
    "keywords",
    "received_ts",
)


def current_articles(feed: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Keep each article's delivery with the largest received_ts.

    Only ``columns`` are carried, so callers that need a few fields do not
    move whole articles through the shuffle.  Columns: article_id, *columns.
    """
    carried = list(dict.fromkeys([*columns, "received_ts"]))
    latest = feed.groupBy("article_id").agg(
        F.max_by(F.struct(*carried), "received_ts").alias("_latest")
    )
    return latest.select("article_id", *[F.col(f"_latest.{c}").alias(c) for c in columns])


def merge_feed_articles(feed: DataFrame) -> DataFrame:
    """Current-articles table: the latest delivery of every article.

    Adds first_received_ts (earliest delivery) and delivery_count (distinct
    delivery times, so exact copies count once).  The result depends only on
    the set of deliveries, so loading them in any batches or order, or twice,
    converges to the same table.
    """
    deliveries = feed.groupBy("article_id", "received_ts").agg(
        F.any_value(F.struct(*[c for c in FEED_COLUMNS if c != "received_ts"])).alias("_d")
    )
    merged = deliveries.groupBy("article_id").agg(
        F.max_by(F.struct("_d", "received_ts"), "received_ts").alias("_latest"),
        F.min("received_ts").alias("first_received_ts"),
        F.count(F.lit(1)).alias("delivery_count"),
    )
    return merged.select(
        "article_id",
        *[F.col(f"_latest._d.{c}").alias(c) for c in FEED_COLUMNS if c != "received_ts"],
        F.col("_latest.received_ts").alias("received_ts"),
        "first_received_ts",
        "delivery_count",
    )


def with_problems(feed: DataFrame) -> DataFrame:
    """Add each delivery's defects and whether it can be used all the same.

    problems lists, in order: bad_time, no_title, no_description, no_tickers,
    no_publisher.  usable is false when the time or the tickers are unusable.
    """
    bad_time = parse_published(F.col("published_utc")).isNull()
    no_tickers = F.size(clean_symbol_array(F.col("tickers"))) == 0
    checks = [
        ("bad_time", bad_time),
        ("no_title", ~is_present(F.col("title"))),
        ("no_description", ~is_present(F.col("description"))),
        ("no_tickers", no_tickers),
        ("no_publisher", F.col("publisher.name").isNull()),
    ]
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return feed.withColumns({"problems": F.filter(found, lambda x: x.isNotNull()), "usable": ~bad_time & ~no_tickers})


def validate_feed(feed: DataFrame) -> DataFrame:
    """Check each distinct delivery for defects; its text stays out of the shuffle.

    Columns: article_id, received_ts, repeats, problems, usable (see ``with_problems``).
    """
    checked = with_problems(feed).groupBy("article_id", "received_ts").agg(
        F.count(F.lit(1)).alias("repeats"), F.any_value(F.struct("problems", "usable")).alias("_d")
    )
    return checked.select("article_id", "received_ts", "repeats", "_d.problems", "_d.usable")


def usable_deliveries(feed: DataFrame) -> DataFrame:
    """The deliveries that can be used, each once, with their fields."""
    return with_problems(feed).where("usable").drop("problems", "usable").dropDuplicates(["article_id", "received_ts"])


def redelivery_changes(feed: DataFrame) -> DataFrame:
    """For articles delivered at two or more times, which fields changed.

    Compares the earliest and the latest delivery; null equals null and
    differs from ''.  Columns: article_id, deliveries, title_changed,
    description_changed, tickers_changed, publisher_changed.
    """
    fields = F.struct("title", "description", "tickers", "publisher")
    per_article = (
        feed.groupBy("article_id", "received_ts")
        .agg(F.any_value(fields).alias("_d"))
        .groupBy("article_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min_by("_d", "received_ts").alias("_first"),
            F.max_by("_d", "received_ts").alias("_last"),
        )
        .where(F.col("deliveries") >= 2)
    )

    def changed(name: str) -> F.Column:
        return (~F.col(f"_first.{name}").eqNullSafe(F.col(f"_last.{name}"))).alias(f"{name}_changed")

    return per_article.select(
        "article_id",
        "deliveries",
        changed("title"),
        changed("description"),
        changed("tickers"),
        changed("publisher"),
    )


def late_arrivals(feed: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Articles whose first delivery landed more than ``max_delay_hours`` after publication.

    Publication time comes from the first delivery.  Columns: article_id,
    published_ts, first_received_ts, delay_hours.
    """
    first = feed.groupBy("article_id").agg(
        F.min("received_ts").alias("first_received_ts"),
        F.min_by("published_utc", "received_ts").alias("published_utc"),
    )
    timed = first.select(
        "article_id",
        parse_published(F.col("published_utc")).alias("published_ts"),
        "first_received_ts",
    ).where(F.col("published_ts").isNotNull())
    delay = hours_between(F.col("first_received_ts"), F.col("published_ts"))
    return timed.select("article_id", "published_ts", "first_received_ts", delay.alias("delay_hours")).where(
        F.col("delay_hours") > F.lit(float(max_delay_hours))
    )
