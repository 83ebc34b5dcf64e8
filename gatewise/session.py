"""Spark session settings used by the jobs, the benchmark and the tests."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "gatewise") -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no UI."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which the driver and all executors share.

    A single machine may leave the setting out: a fresh temporary folder then
    takes its place for as long as the Spark context lives. On a cluster
    executors could not read such a folder, so the missing setting is an error there.
    """
    context, path = spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    if not path and context.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {context.master} share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gatewise-ckpt-"))
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path or context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later plans start from the files: nothing before them runs again, not even
    when executors are lost. The path goes to the log.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
