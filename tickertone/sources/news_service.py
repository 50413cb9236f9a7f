"""Requests to the external news service and the fetch itself.

The fetch runs inside ``mapInPandas`` so requests are spread over tasks; the
HTTP transport is injected (a callable taking one request and a time limit in
seconds and returning ``(http_status, body, error)``), which keeps credentials on the executors and
out of columns, plans and error text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.params import RunParams
from tickertone.schemas import NEWS_PAGES
from tickertone.sources.news_pages import page_outcomes, resolve_pages

FETCH_TIMEOUT_SECONDS = 30  # one try per request, no retry
PAGE_SCHEMA = "ticker string, gte string, lte string, req_limit int, fetched_ts timestamp, http_status int, body string, error string"
PAGE_COLUMNS = [field.split()[0] for field in PAGE_SCHEMA.split(", ")]
# What makes two requests the same.
REQUEST = ("ticker", "gte", "lte", "req_limit")
# A request with one of these outcomes is never sent again.
SETTLED = ("ok", "no_results")

Transport = Callable[[dict, float], tuple[int | None, str | None, str | None]]


def news_requests(tickers: DataFrame, params: RunParams) -> DataFrame:
    """One request per watchlist ticker: date bounds, limit and newest-first order.

    Columns: the watchlist's own columns (ticker, ...), gte, lte, req_limit,
    sort_by, direction.
    """
    day = params.as_of.date()
    return tickers.select(
        "*",
        F.lit(day - dt.timedelta(days=params.lookback_days)).alias("gte"),
        F.lit(day).alias("lte"),
        F.lit(params.news_limit).cast("int").alias("req_limit"),
        F.lit("published_utc").alias("sort_by"),
        F.lit("desc").alias("direction"),
    )


def fetch_page(transport: Transport, request: dict) -> tuple:
    """Send one request and give its row of ``PAGE_SCHEMA``; a failed fetch stays in the row."""
    fetched = dt.datetime.now(dt.timezone.utc)
    try:
        answer = transport(request, FETCH_TIMEOUT_SECONDS)
    except Exception as failure:
        answer = None, None, type(failure).__name__
    return request["ticker"], str(request["gte"]), str(request["lte"]), int(request["req_limit"]), fetched, *answer


def _fetch_partition(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([fetch_page(transport, request) for request in batch.to_dict("records")], columns=PAGE_COLUMNS)

    return run


def news_scan(requests: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """Fetch one page per request through ``transport``; failures come back as rows.

    ``parallelism`` caps concurrent requests (one running task per partition).
    Write the result out before reusing it: each action would fetch again.
    """
    if parallelism is not None:
        requests = requests.repartition(parallelism)
    return requests.mapInPandas(_fetch_partition(transport), PAGE_SCHEMA)


def fetch_missing_pages(requests: DataFrame, transport: Transport, path: str, parallelism: int | None = None) -> DataFrame:
    """Send the requests that have no settled answer at ``path`` and store their pages there.

    Requests are the same only if ticker, dates and limit are.  A restart
    therefore pays for no page twice, and asks again after failures.  Returns the
    latest stored page of every request.
    """
    spark = requests.sparkSession
    keyed = requests.withColumns({"gte": F.col("gte").cast("string"), "lte": F.col("lte").cast("string")})
    spark.createDataFrame([], NEWS_PAGES).write.mode("ignore").parquet(path)
    asked = lambda: spark.read.schema(NEWS_PAGES).parquet(path).join(keyed.select(*REQUEST).distinct(), list(REQUEST), "left_semi")
    settled = page_outcomes(asked()).where(F.col("outcome").isin(*SETTLED)).select("page_id")
    answered = asked().join(settled, "page_id", "left_semi").select(*REQUEST).distinct()
    pages = news_scan(keyed.join(answered, list(REQUEST), "left_anti"), transport, parallelism)
    page_id = F.xxhash64(*REQUEST, "fetched_ts")
    pages.withColumn("page_id", page_id).select(*NEWS_PAGES.names).write.mode("append").parquet(path)
    return resolve_pages(asked()).select(*NEWS_PAGES.names)
