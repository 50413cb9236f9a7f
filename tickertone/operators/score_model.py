"""Estimate the score a model would give to news that has no usable verdict.

An estimate starts at the mean score and adds what is known of the ticker, of
the ticker in the article's week, and of the article's words.  How far each of
these is trusted is measured: a level whose groups differ no more than chance
would have it adds nothing, and neither does text that fails to predict scores
it wasn't fitted to.
"""

from __future__ import annotations

import math
import os
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol_array, is_present
from tickertone.functions.timeparse import parse_published, utc_date
from tickertone.operators.feed import current_articles
from tickertone.operators.replies import chosen_verdicts
from tickertone.operators.sizing import checked_broadcast
from tickertone.session import materialize

NO_VERDICTS_SCORE = 50.0

# Pairs are dealt into five parts by article: one measures the error, one how far words can be trusted.
FOLDS, TEST_FOLD, TRUST_FOLD = 5, 0, 1

# The word model is fitted to about this many pairs, whatever the size of the history.
TEXT_PAIRS = 100_000
WORD_BUCKETS = 1 << 13

# Effects that are smaller than this many standard errors count as chance.
SURE = 3.0


class ScoreModel(NamedTuple):
    """``effects`` has ticker, week (null for all weeks) and effect; ``text`` predicts what they leave, times ``trust``."""

    mean: float
    effects: DataFrame
    text: PipelineModel | None
    trust: float


def scored_pairs(feed: DataFrame, replies: DataFrame) -> DataFrame:
    """Every complete current article with each ticker it names, and the score of its verdict if that is usable.

    Columns: ticker, article_id, received_ts, week, score.
    """
    complete = is_present(F.col("title")) & is_present(F.col("description"))
    thin = feed.select("article_id", "received_ts", "published_utc", "tickers", complete.alias("complete"))
    current = current_articles(thin, ("received_ts", "published_utc", "tickers", "complete")).where("complete")
    week = F.date_trunc("week", utc_date(parse_published(F.col("published_utc")))).cast("date")
    pairs = current.select("article_id", "received_ts", week.alias("week"), F.explode(clean_symbol_array(F.col("tickers"))).alias("ticker"))
    usable = chosen_verdicts(replies).where("status = 'ok'").select("ticker", "article_id", "score")
    return pairs.join(usable, ["ticker", "article_id"], "left").select("ticker", "article_id", "received_ts", "week", "score")


def group_effects(rows: DataFrame, keys: list[str]) -> DataFrame:
    """How far each group's mean of ``rest`` is off zero, drawn towards zero the more the fewer rows it rests on.

    The pull follows from the variance within groups against that between
    them.  No group has an effect if the groups differ no more than by chance.
    """
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("rest").alias("mean"), F.var_pop("rest").alias("spread"))
    total = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.col("spread")).alias("within"), F.sum(F.col("n") * F.col("mean") ** 2).alias("between"),
    ).first()
    pull = math.inf
    if total["groups"] and total["n"] > total["groups"] > 1:
        noise = total["within"] / (total["n"] - total["groups"])
        usual_size = (total["n"] - total["squares"] / total["n"]) / (total["groups"] - 1)
        differences = (total["between"] / (total["groups"] - 1) - noise) / usual_size
        if differences > 0:
            pull = noise / differences
    return groups.select(*keys, (F.col("mean") * F.col("n") / (F.col("n") + F.lit(pull))).alias("effect")).where("effect <> 0")


def with_base(pairs: DataFrame, mean: float, effects: DataFrame) -> DataFrame:
    """Add ``base``, the estimate from mean, ticker and week."""
    overall, _ = checked_broadcast(effects.where("week is null").select("ticker", F.col("effect").alias("overall")))
    weekly, _ = checked_broadcast(effects.where("week is not null").select("ticker", "week", F.col("effect").alias("weekly")))
    joined = pairs.join(overall, "ticker", "left").join(weekly, ["ticker", "week"], "left")
    base = F.lit(mean) + F.coalesce("overall", F.lit(0.0)) + F.coalesce("weekly", F.lit(0.0))
    return joined.withColumn("base", base).drop("overall", "weekly")


def fit_effects(scored: DataFrame, mean: float) -> DataFrame:
    """Effects of tickers, then those of their weeks on what tickers leave unexplained."""
    week = F.lit(None).cast("date").alias("week")
    overall = materialize(group_effects(scored.withColumn("rest", F.col("score") - mean), ["ticker"]).select("ticker", week, "effect"))
    left = with_base(scored, mean, overall).withColumn("rest", F.col("score") - F.col("base")).where("week is not null")
    return materialize(overall.unionByName(group_effects(left, ["ticker", "week"])))


def with_text(pairs: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the ``text`` of each pair's delivery."""
    text = feed.select("article_id", "received_ts", F.concat_ws(" ", "title", "description").alias("text"))
    return text.dropDuplicates(["article_id", "received_ts"]).join(pairs, ["article_id", "received_ts"])


def fit_text(scored: DataFrame, feed: DataFrame, trusted_on: DataFrame) -> tuple[PipelineModel | None, float]:
    """A regression of what the effects leave on hashed words, and how far other pairs bear it out.

    Both frames have ``score`` and ``base``.  The trust is the slope of the
    remainder on the prediction over pairs it was not fitted to.
    """
    count = scored.count()
    if count < 2:
        return None, 0.0
    part = min(1.0, TEXT_PAIRS / count)
    drawn = F.pmod(F.xxhash64("ticker", "article_id"), F.lit(1_000_000)) < int(part * 1_000_000)
    rest = lambda pairs: materialize(with_text(pairs.where(drawn).withColumn("rest", F.col("score") - F.col("base")), feed).select("text", "rest"))
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True),
        LinearRegression(featuresCol="features", labelCol="rest", regParam=1.0, maxIter=20, solver="l-bfgs"),
    ]).fit(rest(scored))
    found = model.transform(rest(trusted_on)).agg(
        F.regr_slope("rest", "prediction").alias("slope"), F.corr("rest", "prediction").alias("corr"), F.count("*").alias("n")
    ).first()
    if found["corr"] is None or math.isnan(found["corr"]) or found["corr"] * math.sqrt(found["n"]) < SURE:
        return None, 0.0
    return model, min(found["slope"], 1.0)


def estimate(model: ScoreModel, pairs: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``est_score``, from 0 to 100, to pairs of ticker, article_id, received_ts and week."""
    based = with_base(pairs, model.mean, model.effects).withColumn("prediction", F.lit(0.0))
    if model.text is not None:
        based = model.text.transform(with_text(based.drop("prediction"), feed)).drop("text", "words", "features")
    raw = F.col("base") + model.trust * F.col("prediction")
    return based.withColumn("est_score", F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))).drop("base", "prediction")


def fit(scored: DataFrame, feed: DataFrame) -> tuple[ScoreModel, DataFrame]:
    """Fit a model to pairs with a score, and measure its error on pairs left out of the fit.

    The error table has one row: pairs, error and error_of_mean, both root mean
    square (null without such pairs).  The effects are then fitted once more to
    all pairs.
    """
    fold = F.pmod(F.xxhash64("article_id"), F.lit(FOLDS))
    seen, trusted_on, left_out = scored.where(fold > TRUST_FOLD), scored.where(fold == TRUST_FOLD), scored.where(fold == TEST_FOLD)
    average = lambda rows: rows.agg(F.coalesce(F.avg("score"), F.lit(NO_VERDICTS_SCORE))).first()[0]
    mean = average(seen)
    effects = fit_effects(seen, mean)
    text, trust = fit_text(with_base(seen, mean, effects), feed, with_base(trusted_on, mean, effects))
    off = lambda value: F.sqrt(F.avg((F.col("score") - value) ** 2))
    error = materialize(estimate(ScoreModel(mean, effects, text, trust), left_out, feed).agg(
        F.count("*").alias("pairs"), off(F.col("est_score")).alias("error"), off(F.lit(mean)).alias("error_of_mean")
    ))
    mean = average(scored)
    return ScoreModel(mean, fit_effects(scored, mean), text, trust), error


def save(model: ScoreModel, model_dir: str) -> None:
    """Store a model under ``model_dir``, which must be new."""
    spark = model.effects.sparkSession
    model.effects.write.parquet(os.path.join(model_dir, "effects"))
    if model.text is not None:
        model.text.save(os.path.join(model_dir, "text"))
    constants = spark.createDataFrame([(model.mean, model.trust, model.text is not None)], "mean double, trust double, reads_text boolean")
    constants.write.parquet(os.path.join(model_dir, "constants"))


def load(spark: SparkSession, model_dir: str) -> ScoreModel:
    """A model stored by ``save``."""
    constants = spark.read.parquet(os.path.join(model_dir, "constants")).first()
    text = PipelineModel.load(os.path.join(model_dir, "text")) if constants["reads_text"] else None
    return ScoreModel(constants["mean"], spark.read.parquet(os.path.join(model_dir, "effects")), text, constants["trust"])


def estimate_unscored_news(feed: DataFrame, replies: DataFrame, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Estimated score of every complete article and ticker without a usable verdict.

    Fits a model to the stored verdicts; with ``out_dir`` (a new folder) it is
    kept there as ``model`` and its error as ``error``.  ``model_dir`` names an
    earlier model to use instead.  Columns: ticker, article_id, est_score.
    """
    pairs = materialize(scored_pairs(feed, replies))
    if model_dir is not None:
        model = load(feed.sparkSession, model_dir)
    else:
        model, error = fit(pairs.where("score is not null"), feed)
        if out_dir is not None:
            save(model, os.path.join(out_dir, "model"))
            error.write.parquet(os.path.join(out_dir, "error"))
    return estimate(model, pairs.where("score is null").drop("score"), feed).select("ticker", "article_id", "est_score")
