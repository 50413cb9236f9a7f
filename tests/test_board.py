"""The live board equals the newest articles of the whole feed, whatever the order of deliveries."""

import datetime as dt
import random

import pytest

from tickertone.operators.articles import latest_n
from tickertone.operators.feed import current_articles
from tickertone.schemas import FEED_ARTICLES
from tickertone.streaming import board
from tickertone.streaming.tables import stream_source


def made_up_deliveries(seed):
    """Articles sent up to four times, their times and tickers changing or becoming unreadable."""
    pick = random.Random(seed)
    rows = []
    for n in range(60):
        for sent in range(pick.randint(1, 4)):
            time = pick.choice([f"2026-03-{pick.randint(1, 28):02d}T10:00:00Z", f"2026-03-{pick.randint(1, 28):02d}", "soon", None])
            tickers = pick.choice([["AA"], [" aa ", "BB"], ["BB"], ["AA", "CC"], [], None])
            stamp = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=sent)
            rows += [(f"a{n}", time, "t", "d", None, None, None, tickers, None, stamp)] * pick.randint(1, 2)
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_board_equals_whole_feed(spark, tmp_path, seed):
    rows = made_up_deliveries(seed)
    landing, folder, checkpoint = (str(tmp_path / name) for name in ("landing", "tables", "checkpoint"))
    for part in range(5):  # a restart after every part
        spark.createDataFrame(rows[part::5], FEED_ARTICLES).coalesce(1).write.mode("append").parquet(landing)
        board.start_latest_n(stream_source(spark, landing, FEED_ARTICLES), folder, checkpoint, news_limit=2).awaitTermination()
        seen = spark.read.schema(FEED_ARTICLES).parquet(landing)
        want = latest_n(current_articles(seen, ("published_utc", "tickers")), 2)
        assert sorted(map(tuple, board.read_latest_n(spark, folder, 2).collect())) == sorted(map(tuple, want.collect()))


def test_next_older_article_returns_from_history(spark, tmp_path):
    stamp = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    sent = lambda i, day, tickers, hour: (f"a{i:02d}", f"2026-03-{day:02d}", "t", "d", None, None, None, tickers, None, stamp + dt.timedelta(hours=hour))
    parts = [
        [sent(i, i, ["AA"], 0) for i in range(1, 13)],
        [sent(i, i, ["BB"], 1) for i in range(5, 13)],  # all but the four oldest leave, more than the board holds
    ]
    landing, folder, checkpoint = (str(tmp_path / name) for name in ("landing", "tables", "checkpoint"))
    for part in parts:
        spark.createDataFrame(part, FEED_ARTICLES).coalesce(1).write.mode("append").parquet(landing)
        board.start_latest_n(stream_source(spark, landing, FEED_ARTICLES), folder, checkpoint, news_limit=1).awaitTermination()
    assert {(r.ticker, r.position, r.article_id) for r in board.read_latest_n(spark, folder, 1).collect()} == {("AA", 1, "a04"), ("BB", 1, "a12")}
