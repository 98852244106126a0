"""Where jobs put intermediate tables: the cluster's shared checkpoint folder.

The folder comes from ``spark.checkpoint.dir`` of the running session. On a
cluster that is a shared file system visible to every executor, so a lost
executor never takes an intermediate result with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark otherwise keeps what a job has shuffled until the driver happens to collect garbage.
_DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; ``RuntimeError`` if none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint folder for this run's ``label``."""
    return f"{checkpoint_root(spark)}/uriage-{label}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df``, written to the new folder ``path`` and read from there; what was shuffled for it leaves the disk at once."""
    with setting(df.sparkSession, _DROP_SHUFFLED, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
