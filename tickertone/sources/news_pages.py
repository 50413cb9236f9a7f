"""Raw pages fetched from the news provider: outcomes, articles, quarantine.

A page is one request's raw reply: JSON ``{status, results[], ...}`` or an
error page, a timeout or a body cut off mid-JSON.  Bodies go through one strict
JSON parse, so an unreadable body is quarantined instead of passing as "no
news", and each element of the results is read by itself, so an odd one costs
its page no other article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.jsontext import is_json_object, strict_json
from tickertone.operators.sizing import spread_for_cpu

UNKNOWN = "Unknown"

# Path of every article field inside an element, and its column.
ELEMENT_FIELDS = {
    "id": "article_id",
    "title": "title",
    "description": "description",
    "author": "author",
    "published_utc": "published_utc",
    "article_url": "article_url",
    "publisher.name": "publisher_name",
}


def with_body(pages: DataFrame) -> DataFrame:
    """Add _readable (body is one JSON object), _status and _results (null unless an array)."""
    staged = spread_for_cpu(pages).withColumn("_parsed", strict_json(F.col("body")))
    staged = staged.withColumn(
        "_readable", F.coalesce(is_json_object(F.col("body"), F.col("_parsed")), F.lit(False))
    )
    page = F.when(F.col("_readable"), F.col("_parsed"))
    return staged.withColumns({
        "_status": F.try_variant_get(page, "$.status", "string"),
        "_results": F.try_variant_get(page, "$.results", "array<variant>"),
    }).drop("_parsed")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Outcome of every fetched page.

    The first that applies: timeout (no HTTP status), http_error (not 200),
    bad_body (not one JSON object), no_results (results absent, null or
    empty), error_status (status not 'OK'), ok.  n_results is null for the
    first three.  Columns: page_id, ticker, outcome, n_results.
    """
    staged = with_body(pages)
    n = F.coalesce(F.array_size("_results"), F.lit(0))
    outcome = (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("_readable"), F.lit("bad_body"))
        .when(n == 0, F.lit("no_results"))
        .when(~F.coalesce(F.col("_status") == "OK", F.lit(False)), F.lit("error_status"))
        .otherwise(F.lit("ok"))
    )
    staged = staged.withColumn("outcome", outcome)
    fetched = ~F.col("outcome").isin("timeout", "http_error", "bad_body")
    return staged.select("page_id", "ticker", "outcome", F.when(fetched, n).cast("int").alias("n_results"))


def _elements(pages: DataFrame, parsed: bool = False) -> DataFrame:
    staged = pages if parsed else with_body(pages)
    return staged.select("page_id", "ticker", F.posexplode("_results").alias("_pos", "e"))


def unwrap_news(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """Raw article elements of every readable page holding a results array.

    No defaults, no cleaning; repeated elements stay, and one that is not an
    object gives a row of nulls.  Columns: page_id,
    ticker, position, article_id, title, description, author, published_utc,
    article_url, publisher_name.
    """
    return _elements(pages, parsed).select(
        "page_id",
        "ticker",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.try_variant_get("e", f"$.{path}", "string").alias(name) for path, name in ELEMENT_FIELDS.items()],
    )


def ingest_news_pages(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """Normalized article rows per requested ticker from readable pages.

    Missing text fields become '', missing author and publisher name
    'Unknown'; incomplete articles are kept.  Columns: page_id, ticker,
    position, article_id, title, description, author, published_utc,
    article_url, source.
    """
    raw = unwrap_news(pages, parsed)
    return raw.select(
        "page_id",
        "ticker",
        "position",
        "article_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("author", F.lit(UNKNOWN)).alias("author"),
        F.coalesce("published_utc", F.lit("")).alias("published_utc"),
        F.coalesce("article_url", F.lit("")).alias("article_url"),
        F.coalesce("publisher_name", F.lit(UNKNOWN)).alias("source"),
    )


def page_quarantine(pages: DataFrame, parsed: bool = False) -> DataFrame:
    """Pages whose body cannot be read, with the reason.

    Columns: page_id, ticker, reason ('null_body' or 'unreadable_body').
    ``parsed`` says the pages already went through ``with_body``.
    """
    staged = (pages if parsed else with_body(pages)).where(~F.col("_readable"))
    reason = F.when(F.col("body").isNull(), F.lit("null_body")).otherwise(F.lit("unreadable_body"))
    return staged.select("page_id", "ticker", reason.alias("reason"))


def write_ingested_pages(pages: DataFrame, out_dir: str) -> None:
    """Write the article rows and the quarantine of a batch of pages as tables.

    Bodies are parsed once and kept while both tables are written.
    """
    import os

    from pyspark import StorageLevel

    parsed = with_body(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest_news_pages(parsed, parsed=True).write.mode("overwrite").parquet(os.path.join(out_dir, "page_articles"))
        page_quarantine(parsed, parsed=True).write.mode("overwrite").parquet(os.path.join(out_dir, "page_quarantine"))
    finally:
        parsed.unpersist()


def resolve_pages(pages: DataFrame) -> DataFrame:
    """One page per request (ticker, gte, lte, req_limit): latest fetch, then largest page_id.

    fetches counts the request's pages.  Columns: ticker, gte, lte,
    req_limit, page_id, fetched_ts, http_status, body, error, fetches.
    """
    carried = ("page_id", "fetched_ts", "http_status", "body", "error")
    chosen = pages.groupBy("ticker", "gte", "lte", "req_limit").agg(
        F.max_by(F.struct(*carried), F.struct("fetched_ts", "page_id")).alias("_p"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return chosen.select("ticker", "gte", "lte", "req_limit", *[F.col(f"_p.{c}").alias(c) for c in carried], "fetches")
