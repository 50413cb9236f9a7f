"""Call the model again for failed calls as they arrive, so that an outage heals by itself.

All progress lies in two tables: the answers, one partition per round of calls,
and each pair's last call.  A round's answers are stored before anything reads
them, and a restart first takes over those stored but not yet counted, so it
neither pays for them again nor loses them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickertone.operators.replies import VERDICT_FIELDS, with_verdict
from tickertone.operators.scoring import DEFAULT_CONCURRENCY, Scorer, score_articles
from tickertone.schemas import MODEL_REPLIES
from tickertone.streaming.queries import CURRENT_VERDICTS, current_verdicts_stream, start_batches
from tickertone.streaming.tables import BATCH, read_upsert_table, table_exists, write_batch

PAIR = ["ticker", "article_id"]
# The pair's verdict as of its last call; ``retries`` counts the calls made after the reply ``reply_id``.
CALLS = T.StructType(
    [*CURRENT_VERDICTS.fields, T.StructField("retries", T.IntegerType()), T.StructField("last_call_ts", T.TimestampType())]
)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass(frozen=True)
class CallRetries:
    """How and when failed calls are repeated, and the ``folder`` that keeps their state.

    ``prompts_of`` gives the prompt rows that ``scorer`` needs for the pairs to call.  The first retry is due
    ``first_delay`` seconds after the failed call, each further one after twice the last wait.
    """

    folder: str
    scorer: Scorer
    model: str
    prompts_of: Callable[[DataFrame], DataFrame]
    max_retries: int = 5
    first_delay: int = 60
    concurrency: int = DEFAULT_CONCURRENCY
    now: Callable[[], dt.datetime] = field(default=_utc_now)

    @property
    def calls_dir(self) -> str:
        return os.path.join(self.folder, "calls")

    @property
    def answers_dir(self) -> str:
        return os.path.join(self.folder, "answers")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every pair's last call.  Columns: those of ``CALLS``."""
        return read_upsert_table(spark, self.calls_dir, PAIR, CALLS)

    def _next_version(self, spark: SparkSession) -> int:
        if not table_exists(spark, self.calls_dir):
            return 0
        return spark.read.parquet(self.calls_dir).agg(F.coalesce(F.max(BATCH) + 1, F.lit(0))).first()[0]

    def _pending(self, spark: SparkSession) -> DataFrame:
        """Pairs to call again, with the time of the next call in ``due_ts``."""
        wait = (F.lit(self.first_delay * 1_000_000) * F.pow(F.lit(2), F.col("retries"))).cast("long")
        failed = self.read(spark).where((F.col("status") == "call_failed") & (F.col("retries") < self.max_retries))
        return failed.withColumn("due_ts", F.timestamp_micros(F.unix_micros("last_call_ts") + wait))

    def take_over_answers(self, spark: SparkSession) -> None:
        """Count the stored answers of the last round, if that was not done yet."""
        version = self._next_version(spark)
        if not table_exists(spark, self.answers_dir):
            return
        answers = spark.read.parquet(self.answers_dir).where(F.col(BATCH) == version)
        if answers.isEmpty():
            return
        found = with_verdict(answers.select(*PAIR, "response", "error")).select(*PAIR, *VERDICT_FIELDS)
        called = self._pending(spark).select(*PAIR, "reply_id", (F.col("retries") + 1).alias("retries"), F.col("due_ts").alias("last_call_ts"))
        write_batch(called.join(found, PAIR).select(*CALLS.names), version, self.calls_dir)

    def store_due_calls(self, spark: SparkSession) -> bool:
        """Make one round of the calls that are due and store the answers; False if none was due."""
        due = self._pending(spark).where(F.col("due_ts") <= F.lit(self.now())).select(*PAIR)
        if due.isEmpty():
            return False
        answers = score_articles(self.prompts_of(due), self.scorer, self.model, self.concurrency, attempt=2)
        write_batch(answers.select(*MODEL_REPLIES.names), self._next_version(spark), self.answers_dir)
        return True

    def call_due(self, spark: SparkSession) -> None:
        """Make every call that is due by now.

        Each micro-batch of replies does this; run it on a timer as well, between streams, if replies may stay out.
        """
        self.take_over_answers(spark)
        for _ in range(self.max_retries):
            if not self.store_due_calls(spark):
                break
            self.take_over_answers(spark)

    def take_replies(self, chosen: DataFrame) -> None:
        """Start anew for pairs whose chosen reply changed; others keep their retries."""
        spark = chosen.sparkSession
        known = self.read(spark).select(*PAIR, "reply_id")
        write_batch(chosen.join(known, [*PAIR, "reply_id"], "left_anti").select(*CALLS.names), self._next_version(spark), self.calls_dir)


def start_call_retries(replies: DataFrame, retries: CallRetries, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of stored replies and call again where a pair's chosen reply failed.

    A batch replayed after a restart finds its replies known and goes on with the calls that are still due.
    """
    spark = replies.sparkSession
    chosen = current_verdicts_stream(replies, ("reply_id", "requested_ts")).withColumnRenamed("requested_ts", "last_call_ts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        retries.take_over_answers(spark)
        retries.take_replies(batch)
        retries.call_due(spark)

    return start_batches(chosen.withColumn("retries", F.lit(0)), "call_retries", checkpoint, on_batch, "update", available_now)
