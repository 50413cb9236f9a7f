"""Scores over whole days: any span of days from stored sums, and lasting shifts in a ticker's tone.

Unlike a watchlist run these count every complete article, not only the newest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numbers import round2
from tickertone.functions.text import clean_symbol_array, is_present
from tickertone.functions.timeparse import parse_published, utc_date
from tickertone.operators.aggregate import as_decimal, joined_sum, label, mean_of_sums, weighted_parts
from tickertone.operators.feed import current_articles
from tickertone.operators.replies import FALLBACK_CONFIDENCE, FALLBACK_SCORE
from tickertone.operators.sizing import checked_broadcast

SUMS = ("sum_sw", "sum_w", "sum_sw_rest", "sum_w_rest", "confidence", "confidence_rest", "news_count")

# Blocks of days double in length from one level to the next; the highest level covers 89 years.
LEVELS = 16

SHORTEST_SEGMENT = 5
SHIFT_PENALTY = 3.0


def daily_sums(feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Sums over every ticker's complete articles of each publication day, from which any mean follows exactly.

    ``verdicts`` are chosen verdicts per (ticker, article_id); an article
    without one counts as a failed call.  Columns: ticker, day and ``SUMS``.
    """
    complete = is_present(F.col("title")) & is_present(F.col("description"))
    thin = feed.select("article_id", "received_ts", "published_utc", "tickers", complete.alias("complete"))
    current = current_articles(thin, ("published_utc", "tickers", "complete")).where("complete")
    day = utc_date(parse_published(F.col("published_utc")))
    dated = current.select("article_id", day.alias("day"), F.explode(clean_symbol_array(F.col("tickers"))).alias("ticker")).where("day is not null")
    joined = dated.join(verdicts.select("ticker", "article_id", "score", "confidence"), ["ticker", "article_id"], "left")
    scored = joined.fillna({"score": FALLBACK_SCORE, "confidence": FALLBACK_CONFIDENCE})
    exact = as_decimal(F.col("confidence"))
    parts = weighted_parts(F.col("score"), F.col("confidence")) | {
        "confidence": exact, "confidence_rest": F.when(exact.isNull(), F.col("confidence")), "news_count": F.lit(1),
    }
    return scored.groupBy("ticker", "day").agg(*[F.sum(part).alias(name) for name, part in parts.items()])


def raw_score() -> Column:
    """The weighted mean score from columns of ``SUMS``."""
    return mean_of_sums(F.col("sum_sw"), F.col("sum_w"), F.col("sum_sw_rest"), F.col("sum_w_rest"))


def day_blocks(sums: DataFrame) -> DataFrame:
    """Sums per ticker over blocks of 1, 2, 4, 8... days.

    Block ``block`` of level ``level`` holds the days whose number since 1970,
    divided by 2 to the power of ``level``, rounds down to it.
    """
    number = F.unix_date("day").cast("long")
    levels = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: F.struct(level.alias("level"), F.call_function("shiftright", number, level).alias("block")))
    spread = sums.select("*", F.inline(levels))
    return spread.groupBy("ticker", "level", "block").agg(*[F.sum(name).alias(name) for name in SUMS])


def span_blocks(spans: DataFrame) -> DataFrame:
    """The fewest blocks that make up each span of ``first_day`` and ``last_day``: at most two of any level."""
    first, last = F.unix_date("first_day").cast("long"), F.unix_date("last_day").cast("long")
    size = lambda level: F.call_function("shiftleft", F.lit(1).cast("long"), level)
    within = lambda level, block: (block * size(level) >= first) & ((block + 1) * size(level) - 1 <= last)

    def of_level(level):
        leftmost = F.ceil((first / size(level))).cast("long")
        rightmost = F.call_function("shiftright", last + 1, level) - 1
        top = level == LEVELS - 1
        # On the highest level there is no larger block to leave the middle ones to.
        found = F.when(top & (leftmost <= rightmost), F.sequence(leftmost, F.greatest(leftmost, rightmost))).otherwise(
            F.array_distinct(F.array(leftmost, rightmost)))
        needed = F.filter(found, lambda block: within(level, block) & (top | ~within(level + 1, F.call_function("shiftright", block, F.lit(1)))))
        return F.transform(needed, lambda block: F.struct(level.alias("level"), block.alias("block")))

    blocks = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), of_level))
    return spans.select("first_day", "last_day", F.inline(blocks))


def span_scores(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """Every ticker's score over each distinct span of ``first_day`` and ``last_day`` on which it had news.

    A span reads as many blocks as its length has binary digits, twice at most.
    Columns: first_day, last_day, ticker, score, sentiment, news_count, avg_confidence.
    """
    needed, _ = checked_broadcast(span_blocks(spans.select("first_day", "last_day").distinct()))
    sums = blocks.join(needed, ["level", "block"]).groupBy("first_day", "last_day", "ticker").agg(*[F.sum(name).alias(name) for name in SUMS])
    raw = sums.withColumn("raw", raw_score())
    confidence = joined_sum(F.col("confidence"), F.col("confidence_rest")) / F.col("news_count")
    return raw.select(
        "first_day", "last_day", "ticker", round2(F.col("raw")).alias("score"), label(F.col("raw")).alias("sentiment"),
        "news_count", round2(confidence).alias("avg_confidence"),
    )


def segment_starts(values: np.ndarray, shortest: int = SHORTEST_SEGMENT, strength: float = SHIFT_PENALTY) -> list[int]:
    """Where the best split of a series into level segments starts its segments, the first one left out.

    The best split has the smallest squared distance from segment means plus a
    penalty per shift, which grows with the series' day-to-day noise.  Splits
    up to every end are built on the best ones before.  Of equally good ones the
    split with the fewest shifts, then the one with the earliest, wins.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    centred = values - values.mean()
    penalty = strength * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    same = 1e-9 * (1.0 + squares[-1])  # closer costs differ by rounding only
    best: list[tuple[float, int, list[int]] | None] = [None] * (n + 1)
    best[0] = (0.0, 0, [])
    for end in range(shortest, n + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        costs = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs += [best[s][0] + (penalty if s else 0.0) for s in starts]
        ties = starts[costs <= costs.min() + same]
        splits = [(best[s][1] + (s > 0), best[s][2] + ([int(s)] if s else [])) for s in ties]
        best[end] = (float(costs.min()), *min(splits))
    return best[n][2]


def tone_shifts(sums: DataFrame) -> DataFrame:
    """Days on which a ticker's tone changed its level for good.

    A ticker's tone on a day is its weighted mean score over all that day's
    articles; days without news are skipped.  One task handles one ticker's
    days, a few hundred numbers a year.  Columns: ticker, day, before, after (the
    mean tones of the days between the shifts around it).
    """

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        tones = days["tone"].to_numpy()
        starts = [0, *segment_starts(tones), len(tones)]
        means = [tones[a:b].mean() for a, b in zip(starts, starts[1:])]
        found = starts[1:-1]
        return pd.DataFrame({"ticker": days["ticker"].iloc[0], "day": days["day"].iloc[found], "before": means[:-1], "after": means[1:]})

    tones = sums.select("ticker", "day", raw_score().alias("tone"))
    return tones.groupBy("ticker").applyInPandas(shifts, "ticker string, day date, before double, after double")
