"""Jobs over tuning records (trials) and per-epoch validation logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewise.operators import trials as T
from gatewise.session import new_folder, stored
from gatewise.sources.runs import append_records, read_records
from gatewise.sources.tables import read_table


def _trials(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trials")


def consolidate_trial_records(spark: SparkSession, base_dir: str, run_table: str | None = None) -> DataFrame:
    """Append one flat row per study and trial to a run table, and read all runs back from there.

    Without ``run_table`` the records go to a new one. A trial recorded again counts with its latest record.
    """
    run_table = run_table or new_folder(spark, "trial-records")
    append_records(T.consolidate(_trials(spark, base_dir)), run_table, ["study_name"])
    return read_records(spark, run_table, ["study_name", "trial_number"])


def rank_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running best and best trial of each study."""
    return T.rank_trials(_trials(spark, base_dir))


def parameter_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial value by hyperparameter level, with a variance-share importance."""
    return T.parameter_effects(_trials(spark, base_dir))


def study_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per tuning study, written as a table."""
    return stored(T.study_summary(_trials(spark, base_dir)), "study-summary")


def trial_loss_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-epoch training losses of each trial."""
    return T.trial_loss_curves(_trials(spark, base_dir))


def reconcile_trials_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial records checked against their logged epoch history."""
    return T.reconcile(_trials(spark, base_dir), read_table(spark, base_dir, "epoch_history"))


def early_stopping_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early-stopping replay over logged epoch histories."""
    return T.early_stopping_trace(read_table(spark, base_dir, "epoch_history"))


def record_studies(spark: SparkSession, base_dir: str, run_table: str) -> DataFrame:
    """Append one study record (best parameters and value) per study and read them back."""
    append_records(study_summary(spark, base_dir), run_table, ["study_name"])
    return read_records(spark, run_table, ["study_name"])
