"""Readers for the stored tables and the two views most jobs start from:
current transactions and the scored set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise.functions.columns import argmax


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def current_transactions(txns: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per id: the delivery with the greatest ``ingested_at``.

    Versions sharing id and ``ingested_at`` are identical, so any of them may
    win. Only ``columns`` (default: all) are carried, which keeps the scan
    narrow. One ``max_by`` for each column plans as a hash aggregate, so
    repeated deliveries collapse before the shuffle and nothing is sorted.
    """
    wanted = [c for c in (columns if columns is not None else txns.columns) if c not in ("id", "ingested_at")]
    return txns.select("id", "ingested_at", *wanted).groupBy("id").agg(
        F.max("ingested_at").alias("ingested_at"), *[F.max_by(c, "ingested_at").alias(c) for c in wanted])


def labelled_transactions(txns: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Current transactions whose label is known."""
    cols = list(dict.fromkeys(["Class", *columns]))
    return current_transactions(txns, cols).filter(F.col("Class").isNotNull())


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Per (model_id, txn_id): the log row with the greatest ``scored_at`` and the attempt count.

    The log is hash-partitioned by ``txn_id`` before aggregating, so a later
    join to transactions by id reuses the partitioning instead of shuffling
    the scores a second time.
    """
    return (score_log.select("model_id", "txn_id", "scored_at", "probs")
            .repartition("txn_id")
            .groupBy("txn_id", "model_id")
            .agg(F.max_by(F.struct("scored_at", "probs"), F.col("scored_at")).alias("_last"),
                 F.count(F.lit(1)).alias("attempts"))
            .select("model_id", "txn_id", F.col("_last.scored_at").alias("scored_at"),
                    F.col("_last.probs").alias("probs"), "attempts"))


def scored_set(score_log: DataFrame, txns: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Logged scores joined to current labels.

    Per model and transaction the latest log row is kept; it is dropped when
    its probabilities are missing, the transaction is unknown or unlabelled.
    Columns: model_id, txn_id, y, pred (argmax, first index on ties), p0, p1,
    probs, plus any requested transaction ``columns``.
    """
    scores = latest_scores(score_log).filter(F.col("probs").isNotNull())
    labels = labelled_transactions(txns, columns)
    joined = scores.join(labels, scores["txn_id"] == labels["id"], "inner")
    return joined.select(
        "model_id", "txn_id", F.col("Class").alias("y"), argmax("probs").alias("pred"),
        F.get("probs", 0).alias("p0"), F.get("probs", 1).alias("p1"), "probs",
        *[F.col(c) for c in columns if c != "Class"])


def read_csv_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A headed CSV table with the given schema, or with inferred types when none is given."""
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None) -> None:
    """Write a table once (an existing path is an error); ``partition_by`` writes all parts in one pass."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
