"""The news service as a Spark data source, for single reads and for polling.

    spark.dataSource.register(news_source(transport))
    spark.read.format("ticker_news").options(tickers="AB,CD", gte="2026-03-22", lte="2026-03-29").load()
    spark.readStream.format("ticker_news").options(tickers="AB,CD", first_day="2026-03-22").load()

Every request is a partition of its own, so as many are sent at once as tasks
run.  A stream's offset is the last day asked for: each micro-batch requests
the days that have ended since, and a restart continues after the checkpointed
day.  Write what is read before using it; each action on a plain read fetches anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tickertone.params import DEFAULT_NEWS_LIMIT
from tickertone.sources.news_service import PAGE_SCHEMA, Transport, fetch_page

FORMAT = "ticker_news"


class NewsRequest(InputPartition):
    """One request to the news service."""

    def __init__(self, ticker: str, gte: str, lte: str, req_limit: int):
        self.request = {
            "ticker": ticker, "gte": gte, "lte": lte, "req_limit": req_limit, "sort_by": "published_utc", "direction": "desc",
        }


def _utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def news_source(transport: Transport, today: Callable[[], dt.date] = _utc_today) -> type[DataSource]:
    """A data source class that sends its requests through ``transport``.

    Options: ``tickers`` (comma-separated), ``limit`` (articles per request);
    for a single read ``gte`` and ``lte``, the first and last day; for a stream
    ``first_day``.  Rows have the columns of ``news_scan``; a failed fetch is a
    row, too.
    """

    class Requests:
        def __init__(self, options: dict):
            self.options = options
            self.limit = int(options.get("limit", DEFAULT_NEWS_LIMIT))
            self.tickers = sorted({ticker.strip().upper() for ticker in options["tickers"].split(",") if ticker.strip()})

        def between(self, gte: str, lte: str) -> list[InputPartition]:
            return [NewsRequest(ticker, gte, lte, self.limit) for ticker in self.tickers]

        def read(self, partition: NewsRequest) -> Iterator[tuple]:
            yield fetch_page(transport, partition.request)

    class Reader(Requests, DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return self.between(self.options["gte"], self.options["lte"])

    class StreamReader(Requests, DataSourceStreamReader):
        def initialOffset(self) -> dict:
            first = dt.date.fromisoformat(self.options["first_day"])
            return {"day": (first - dt.timedelta(days=1)).isoformat()}

        def latestOffset(self) -> dict:
            ended = (today() - dt.timedelta(days=1)).isoformat()
            return {"day": max(ended, self.initialOffset()["day"])}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            after = dt.date.fromisoformat(start["day"]) + dt.timedelta(days=1)
            return self.between(after.isoformat(), end["day"]) if after.isoformat() <= end["day"] else []

    class NewsSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader(self.options)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return StreamReader(self.options)

    return NewsSource
