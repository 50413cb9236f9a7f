"""Scores for days on which a ticker had no news, from the tickers that the news links it to.

A random walk starts at the ticker and moves along shared articles.  Where it
may end is the solution of one linear equation per ticker and day, solved for
all of them together, step by step, as joins and sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.aggregate import NO_NEWS_SCORE
from tickertone.operators.sizing import checked_broadcast
from tickertone.session import materialize

END_CHANCE = 0.15  # of ending before each move
# Every step cuts the error to 0.56 of the last one's, so these leave less than 1e-11 of it.
STEPS = 44
STEPS_PER_TABLE = 4  # steps between written tables, which cut the lineage


def _moves(pairs: DataFrame) -> DataFrame:
    """The chance of each move that a walk can make from ``ticker``.  Columns: ticker, other, chance."""
    both = pairs.select(F.col("ticker_a").alias("ticker"), F.col("ticker_b").alias("other"), "articles").unionByName(
        pairs.select(F.col("ticker_b").alias("ticker"), F.col("ticker_a").alias("other"), "articles")
    )
    totals = both.groupBy("ticker").agg(F.sum("articles").alias("_all"))
    return both.join(totals, "ticker").select("ticker", "other", (F.col("articles") / F.col("_all")).alias("chance"))


def _walk_ends(moves: DataFrame, scores: DataFrame, end_chance: float, steps: int) -> DataFrame:
    """Where walks from every linked ticker end, per day.  Columns: ticker, day, reach, total.

    ``scores`` has every linked ticker and day, with a null score where there is no news.  ``reach`` is the chance of
    ending at a score and ``total`` the sum of these chances times the scores.  Both solve
    x = end_chance * own + (1 - end_chance) * (mean x of the next tickers).  As shared articles link both ways, the
    equation's eigenvalues are real, and Chebyshev's weights on the last two steps converge on it twice as fast as
    repeating it.
    """
    stay = 1.0 - end_chance
    # A row per move, plus one that carries a ticker's own values on, so that each step reads the last one once.
    own = moves.select("ticker").distinct().select("ticker", F.col("ticker").alias("other"), F.lit(None).cast("double").alias("chance"))
    routes = moves.unionByName(own).select(F.col("ticker").alias("source"), F.col("other").alias("ticker"), "chance")
    routes, _ = checked_broadcast(materialize(routes))

    start = {"reach": F.when(F.col("score").isNotNull(), end_chance).otherwise(0.0), "total": F.coalesce(F.col("score") * end_chance, F.lit(0.0))}
    state = scores.select(
        "ticker", "day", *[value.alias(f"{name}_{role}") for name, value in start.items() for role in ("base", "now")],
        *[F.lit(0.0).alias(f"{name}_before") for name in start],
    )
    state, weight = materialize(state), 2.0
    for step in range(1, steps):
        weight = 1.0 / (1.0 - stay * stay * weight / 4.0)
        sums = []
        for name in start:
            sums.append(F.sum(F.col("chance") * F.col(f"{name}_now")).alias(f"{name}_next"))
            sums += [F.max(F.when(F.col("chance").isNull(), F.col(f"{name}_{role}"))).alias(f"{name}_{role}") for role in ("base", "now", "before")]
        summed = state.join(routes, "ticker").groupBy(F.col("source").alias("ticker"), "day").agg(*sums)
        columns = []
        for name in start:
            base, now, before = (F.col(f"{name}_{role}") for role in ("base", "now", "before"))
            ahead = (stay * F.col(f"{name}_next") + base - before) * weight + before
            columns += [base, now.alias(f"{name}_before"), ahead.alias(f"{name}_now")]
        state = summed.select("ticker", "day", *columns)
        if step % STEPS_PER_TABLE == 0:
            state = materialize(state)
    return state.select("ticker", "day", F.col("reach_now").alias("reach"), F.col("total_now").alias("total"))


def estimate_quiet_days(
    tickers: DataFrame, daily: DataFrame, pairs: DataFrame, first_day, last_day, end_chance: float = END_CHANCE, steps: int = STEPS
) -> DataFrame:
    """An estimated score for each of ``tickers`` and day of the span that ``daily`` has no score for.

    ``daily`` has a score per ticker and day with news, ``pairs`` the number of articles that name two tickers.
    ``reach`` says how much the estimate rests on: the chance that a walk ends at a ticker with news that day.  Without
    any, the score is 50.  Columns: ticker, day, est_score, reach.
    """
    days = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day")
    daily = materialize(daily.select("ticker", "day", "score"))
    moves = _moves(pairs)
    every = tickers.select("ticker").unionByName(moves.select("ticker")).distinct().select("ticker", days)
    scores = materialize(every.join(daily, ["ticker", "day"], "left"))
    ends = _walk_ends(moves, scores.join(moves.select("ticker").distinct(), "ticker", "left_semi"), end_chance, steps)
    # A day without any score leaves nothing to reach; rounding must not lift a mean out of the day's scores.
    span = F.broadcast(daily.groupBy("day").agg(F.min("score").alias("low"), F.max("score").alias("high")))
    quiet = scores.where(F.col("score").isNull()).drop("score").join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    found = quiet.join(ends, ["ticker", "day"], "left").join(span, "day", "left")
    reached = F.col("low").isNotNull() & (F.coalesce("reach", F.lit(0.0)) > 0)
    mean = F.greatest("low", F.least("high", F.col("total") / F.col("reach")))
    return found.select(
        "ticker", "day", F.when(reached, mean).otherwise(NO_NEWS_SCORE).alias("est_score"),
        F.when(reached, F.col("reach")).otherwise(0.0).alias("reach"),
    )
