"""Structured Streaming versions of the cleaning, scoring and counting jobs.

Every query checkpoints to ``checkpoint`` and writes each micro-batch to its
own ``epoch=<id>/attempt=<unique>`` folder. A batch replayed after a stop
writes another attempt of the same epoch with the same rows; readers keep one
attempt per epoch and fold the epochs into the current table, so restarts
neither lose nor double output.

State lives in Spark's state store (RocksDB when available) as built-in
per-key aggregates: the latest, or the first, version of each key. Counts over
current versions are taken when the result is read, so a later version moves
its key from one count to another.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatewise.functions.columns import argmax, event_time
from gatewise.operators import metrics as M
from gatewise.operators import network as N
from gatewise.operators.transactions import validate
from gatewise.sources import csv_uploads as U
from gatewise.sources.bundles import ModelBundle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap, unless a provider is already configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def epoch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch sink: write the batch (optionally transformed) to a new
    ``out_dir/epoch=<id>/attempt=<unique>`` folder, then record the attempt as complete.

    A batch replayed after a failure writes a second attempt of the same epoch
    instead of replacing files. An attempt that was stopped half-way has no
    record, and readers never look at it.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        data = transform(batch) if transform else batch
        attempt = f"a{uuid.uuid4().hex}"
        data.write.mode("errorifexists").parquet(f"{out_dir}/epoch={epoch_id}/attempt={attempt}")
        record = batch.sparkSession.range(1).select(F.lit(epoch_id).cast("int").alias("epoch"), F.lit(attempt).alias("attempt"))
        record.write.parquet(f"{out_dir}/{COMPLETE}/{attempt}")
    return write


# Spark's readers skip folders with a leading underscore unless they are asked for.
COMPLETE = "_complete"


def committed(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of ``out_dir`` from one complete attempt per epoch (replays of an epoch hold the same rows)."""
    complete = spark.read.schema("epoch int, attempt string").parquet(f"{out_dir}/{COMPLETE}/*") \
        .groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(out_dir).join(complete, ["epoch", "attempt"], "left_semi").drop("attempt")


def _start(df: DataFrame, name: str, checkpoint: str, sink, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_by_epoch(spark: SparkSession, out_dir: str, key: Sequence[str]) -> DataFrame:
    """Fold epoch folders: per key, the row written by the latest epoch."""
    changes = committed(spark, out_dir)
    columns = [c for c in changes.columns if c not in ("epoch", *key)]
    return changes.groupBy(*key).agg(*[F.max_by(c, "epoch").alias(c) for c in columns]) \
        .select(*[c for c in changes.columns if c != "epoch"])


# ---------------------------------------------------------------------------
# Transactions: clean current table and quarantine
# ---------------------------------------------------------------------------

def start_upsert(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Merge the raw transaction stream into the clean table (per id, latest valid version).

    The per-id aggregate (latest row, version count, label set) is the
    streaming state; each batch emits the ids it touched.
    """
    use_rocksdb_state(raw.sparkSession)
    valid, quarantine = validate(raw)
    cols = raw.columns
    merged = valid.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("ingested_at")).alias("_row"),
        F.count(F.lit(1)).alias("versions"), F.collect_set("Class").alias("_classes"))
    clean = merged.select(*[F.col(f"_row.{c}").alias(c) for c in cols], "versions",
                          (F.size("_classes") > 1).alias("class_changed"))
    return [_start(clean, "clean", checkpoint, epoch_writer(f"{out_dir}/clean"), "update", available_now),
            _start(quarantine, "quarantine", checkpoint, epoch_writer(f"{out_dir}/quarantine"), "append",
                   available_now)]


def read_upserted(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_by_epoch(spark, f"{out_dir}/clean", ["id"])


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every invalid row that has arrived, repeats included, with the rules it breaks."""
    return committed(spark, f"{out_dir}/quarantine").drop("epoch")


# ---------------------------------------------------------------------------
# Score log: clean score table
# ---------------------------------------------------------------------------

def start_score_merge(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per (model, transaction) the latest attempt and the attempt count, whatever the arrival order."""
    use_rocksdb_state(log.sparkSession)
    merged = log.groupBy("model_id", "txn_id").agg(
        F.max_by(F.struct("scored_at", "probs"), F.col("scored_at")).alias("_last"), F.count(F.lit(1)).alias("attempts"))
    out = merged.select("model_id", "txn_id", F.col("_last.scored_at").alias("scored_at"),
                        F.col("_last.probs").alias("probs"), "attempts")
    return _start(out, "scores", checkpoint, epoch_writer(f"{out_dir}/scores"), "update", available_now)


def read_merged_scores(spark: SparkSession, out_dir: str, txns: DataFrame) -> DataFrame:
    last = latest_by_epoch(spark, f"{out_dir}/scores", ["model_id", "txn_id"])
    ids = txns.select("id").distinct().withColumn("known_txn", F.lit(True))
    return last.join(ids, last["txn_id"] == ids["id"], "left").select(
        "model_id", "txn_id", "scored_at", "probs", F.get("probs", 1).alias("prob1"), "attempts",
        F.coalesce("known_txn", F.lit(False)).alias("known_txn"))


# ---------------------------------------------------------------------------
# Scoring each transaction once
# ---------------------------------------------------------------------------

def start_first_scoring(raw: DataFrame, bundles: Sequence[ModelBundle], out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Score each id once, from its first-arriving version, with every bundle.

    The state keeps when an id first arrived (the time of its micro-batch,
    which a replay repeats) and its earliest version in that batch. Only ids
    that are new in a batch leave the state, so later versions are not scored.
    """
    use_rocksdb_state(raw.sparkSession)
    columns = ["ingested_at", *sorted({f for b in bundles for f in b.feature_names})]
    now = F.current_timestamp()
    firsts = raw.withColumn("_arrived", now).groupBy("id").agg(
        F.min("_arrived").alias("_arrived"),
        *[F.min_by(c, F.struct("_arrived", "ingested_at")).alias(c) for c in columns]) \
        .filter(F.col("_arrived") == now).drop("_arrived")

    def score_batch(batch: DataFrame) -> DataFrame:
        scored = N.score(batch, list(bundles), extra=["ingested_at"])
        return scored.select("model_id", "id", F.col("ingested_at").alias("scored_from"),
                             "logit0", "logit1", "prob0", "prob1", "y_pred")

    return _start(firsts, "scored", checkpoint, epoch_writer(f"{out_dir}/scored", score_batch), "update",
                  available_now)


def read_first_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return committed(spark, f"{out_dir}/scored").drop("epoch")


# ---------------------------------------------------------------------------
# Counts that move when a label or score changes
# ---------------------------------------------------------------------------

def start_hourly_class_counts(raw: DataFrame, out_dir: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the event time and label of each id's current version, for counts per event hour."""
    use_rocksdb_state(raw.sparkSession)
    current = raw.groupBy("id").agg(*[F.max_by(c, "ingested_at").alias(c) for c in ("Time", "Class")])
    return _start(current, "hourly", checkpoint, epoch_writer(f"{out_dir}/hourly"), "update", available_now)


def read_hourly_class_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per event hour, ids by current label."""
    hour_start = event_time(F.floor(F.col("Time") / 3600) * 3600)
    return latest_by_epoch(spark, f"{out_dir}/hourly", ["id"]).groupBy(hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Class") == 1).alias("n_fraud"),
        F.count_if(F.col("Class") == 0).alias("n_normal"), F.count_if(F.col("Class").isNull()).alias("n_unlabelled"))


def start_model_confusion(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the prediction of each model's latest score of a transaction, for confusion counts."""
    use_rocksdb_state(log.sparkSession)
    predicted = F.when(F.col("probs").isNotNull(), argmax("probs"))
    latest = log.select("model_id", "txn_id", "scored_at", predicted.alias("predicted")) \
        .groupBy("model_id", "txn_id").agg(F.max_by("predicted", "scored_at").alias("predicted"))
    return _start(latest, "confusion", checkpoint, epoch_writer(f"{out_dir}/confusion"), "update", available_now)


def read_model_confusion(spark: SparkSession, out_dir: str, labels: DataFrame) -> DataFrame:
    """Per model, confusion cells over the transactions that ``labels`` (id, Class) knows now.

    Labels join at reading time, so a score may arrive long before its label.
    """
    latest = latest_by_epoch(spark, f"{out_dir}/confusion", ["model_id", "txn_id"]).filter("predicted IS NOT NULL")
    scored = latest.join(labels, latest["txn_id"] == labels["id"]).select("model_id", "Class", "predicted")
    return M.confusion_matrix(scored, ["model_id"], "Class", "predicted", labels=(0, 1)).drop("row_pct")


# ---------------------------------------------------------------------------
# CSV upload lines
# ---------------------------------------------------------------------------

def start_upload_parsing(lines: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Parse upload lines as they arrive; data lines wait in join state until their header arrives."""
    use_rocksdb_state(lines.sparkSession)
    header_table = U.headers(lines)
    data = U.data_lines(lines)
    tagged = U.tag_lines(data.join(header_table, "upload_id", "inner"))
    return _start(tagged, "uploads", checkpoint, epoch_writer(f"{out_dir}/uploads"), "append", available_now)


def read_parsed_uploads(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    tagged = committed(spark, f"{out_dir}/uploads").drop("epoch")
    return U.split_tagged(tagged)
