"""Training-data preparation jobs: scaler, exact stratified split, samples,
class weights and minibatches, all over current transactions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gatewise import LABEL, MODEL_FEATURES
from gatewise.operators import prepare as R
from gatewise.operators.transactions import label_corrections as _label_corrections
from gatewise.operators.transactions import upsert_transactions as _upsert
from gatewise.session import new_folder, stored
from gatewise.sources.bundles import load_bundles
from gatewise.sources.tables import current_transactions, labelled_transactions, read_table

log = logging.getLogger(__name__)

SEED = 42
RATIOS = (0.7, 0.15, 0.15)


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txns")


def fit_scaler(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min and max of each model feature over labelled current transactions, written as a table."""
    labelled = labelled_transactions(_txns(spark, base_dir), MODEL_FEATURES)
    return stored(R.fit_minmax(labelled, MODEL_FEATURES), "scaler")


def feature_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range and present count of each model feature over current transactions."""
    return R.feature_ranges(current_transactions(_txns(spark, base_dir), MODEL_FEATURES), MODEL_FEATURES)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current transactions per label value, unlabelled included."""
    return R.class_distribution(current_transactions(_txns(spark, base_dir), [LABEL]), LABEL)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights over labelled current transactions."""
    return R.class_weights(labelled_transactions(_txns(spark, base_dir)), LABEL)


def apply_scaler(spark: SparkSession, base_dir: str, model_id: str = "gru_ln_h16_l2") -> DataFrame:
    """Current transactions scaled with one saved model's stored min-max scaler."""
    bundle = load_bundles(spark, base_dir, [model_id])[model_id]
    stored = {f: (lo, hi) for f, lo, hi in bundle.scaler}
    scaler = [(f, *stored.get(f, (None, None))) for f in MODEL_FEATURES]
    cur = current_transactions(_txns(spark, base_dir), [*MODEL_FEATURES, LABEL])
    return R.apply_minmax(cur, scaler, keep=["id", LABEL]).select("id", *MODEL_FEATURES, LABEL)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, validation or test for each labelled current transaction, exact per-class sizes; written with a folder per split."""
    labelled, path = stored(labelled_transactions(_txns(spark, base_dir)).select("id", LABEL), "labelled"), new_folder(spark, "split")
    R.stratified_split(labelled, LABEL, "id", RATIOS, SEED).select("id", LABEL, "split") \
        .write.partitionBy("split").parquet(path)
    return spark.read.parquet(path)


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, share and class counts of each split, with totals."""
    return R.split_summary(stratified_split(spark, base_dir), LABEL)


def stratified_sample(spark: SparkSession, base_dir: str, fraction: float = 0.2) -> DataFrame:
    """An exact 20% sample of every class of labelled current transactions."""
    cur = current_transactions(_txns(spark, base_dir), [LABEL])
    return R.stratified_sample(cur, LABEL, "id", fraction, SEED).select("id", LABEL)


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffled minibatches of 64 for epoch 0."""
    labelled = labelled_transactions(_txns(spark, base_dir)).select("id")
    return R.assign_batches(labelled, "id", 64, SEED, 0).select("id", "batch")


def prepare_training_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled model features of labelled current transactions with an exact 70/15/15 split.

    The processed table, the split folders and the scaler are written to a new
    folder of the shared one; the rows returned are read from there.
    """
    out = new_folder(spark, "prepared")
    write_prepared(spark, _txns(spark, base_dir), out)
    return spark.read.parquet(f"{out}/processed")


def prepare_training_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, share and class counts of each split as written, after checking that no labelled transaction was lost."""
    out, txns = new_folder(spark, "prepared"), _txns(spark, base_dir)
    report = write_prepared(spark, txns, out)
    expected = labelled_transactions(txns).count()
    written = spark.read.parquet(f"{out}/processed").count()
    if written != expected:
        raise ValueError(f"{expected} labelled transactions, but wrote {written}")
    return report


def prepared_table(txns: DataFrame, features: list[str] = MODEL_FEATURES, label: str = LABEL,
                   ratios=RATIOS, seed: int = SEED) -> tuple[DataFrame, list[tuple[str, float | None, float | None]]]:
    """(processed table with ``split``, fitted scaler).

    The label column is required; absent features are reported and skipped.
    The scaler is fitted on all labelled current rows, as the processed table
    is scaled before it is split.
    """
    if label not in txns.columns or "id" not in txns.columns:
        raise ValueError(f"input lacks required columns: {[c for c in ('id', label) if c not in txns.columns]}")
    present = [f for f in features if f in txns.columns]
    missing = [f for f in features if f not in txns.columns]
    if missing:
        log.warning("skipping absent features: %s", missing)
    labelled = stored(labelled_transactions(txns, present), "labelled")
    scaler = [(r["feature"], r["min"], r["max"]) for r in R.fit_minmax(labelled, present).collect()]
    order = {f: i for i, f in enumerate(present)}
    scaler.sort(key=lambda t: order[t[0]])
    scaled = R.apply_minmax(labelled, scaler, keep=["id", label])
    split = R.stratified_split(scaled, label, "id", ratios, seed)
    return split.select("id", *present, label, "split"), scaler


def write_prepared(spark: SparkSession, txns: DataFrame, out_dir: str) -> DataFrame:
    """Write the processed table, the scaler and the split report, which is also returned.

    ``processed/`` holds all rows in one folder per split (``split=train`` and so
    on), ``scaler/`` the fitted (feature, min, max) table, and ``report/`` the size
    and class counts of each split with their total.
    """
    table, scaler = prepared_table(txns)
    table.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/processed")
    spark.createDataFrame(scaler, "feature string, min double, max double") \
        .write.mode("errorifexists").parquet(f"{out_dir}/scaler")
    R.split_summary(spark.read.parquet(f"{out_dir}/processed"), LABEL).write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def upsert_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean current-transaction table: latest valid version per id.

    The clean table is written with its delivery history, so that later
    deliveries can be merged into it, and the rejected rows with the rules they break.
    """
    clean, rejected = _upsert(_txns(spark, base_dir))
    stored(rejected, "transaction-quarantine")
    return stored(clean, "clean-transactions").drop("lowest_class", "highest_class", "deliveries")


def label_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose label changed between deliveries."""
    return _label_corrections(_txns(spark, base_dir))
