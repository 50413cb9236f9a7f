"""Spark session helpers for running the jobs and locating shared storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "tickertone", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE stays on so partition counts and join strategies adapt at run time;
    time stamps are shown in UTC (results never depend on the zone).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs keep state and written tables.

    Read from the context's checkpoint directory or ``spark.checkpoint.dir``.
    Only a local-mode session (one machine) without either gets a fresh
    folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if sc.master.startswith("local"):
        import tempfile

        found = tempfile.mkdtemp(prefix="tickertone-")
        sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    raise RuntimeError("no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for one job's written tables under the shared folder.

    With ``source`` (the folder of the input tables) each input gets its own
    sub-folder, so runs over different table sets never mix.
    """
    import hashlib
    import os

    parts = [shared_dir(spark), "tickertone", name]
    if source is not None:
        parts.append(hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12])
    return os.path.join(*parts)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used for small intermediate results read by several branches of a plan,
    so the work behind them runs once and survives lost executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_groups(df, group: str, within: str):
    """Write ``df`` once to the shared folder, apart by ``group``, so that one group is read without the others.

    Rows equal in ``within`` stay together in one file.
    """
    import uuid

    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.repartition(within).write.partitionBy(group).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
