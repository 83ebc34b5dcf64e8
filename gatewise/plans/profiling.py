"""Profiling jobs over the raw transaction table (as stored, repeats included)
and the trial records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise.operators import profile as P
from gatewise.sources.tables import read_table

RECEIVED_TABLES = ("card_txns", "score_log", "model_bundles", "model_weights", "trials", "epoch_history", "csv_uploads")


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txns")


def column_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, type and present-value count of each raw transaction column."""
    return P.column_info(_txns(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric column."""
    return P.describe_numeric(_txns(spark, base_dir))


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of the trial text columns."""
    return P.describe_categorical(read_table(spark, base_dir, "trials"), ["study_name", "state", "run_id"])


def table_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, missing cells and column counts per type class and type."""
    return P.table_overview(_txns(spark, base_dir))


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with missing values, their counts and shares."""
    return P.missing_counts(_txns(spark, base_dir)).drop("type_class")


def audit_missing_values(spark: SparkSession, base_dir: str, tables: Sequence[str] = RECEIVED_TABLES) -> DataFrame:
    """Columns with missing values in every table the jobs receive, with their type class, counts and shares."""
    counts = [P.missing_counts(read_table(spark, base_dir, name)).select(F.lit(name).alias("table_name"), "*")
              for name in tables]
    return reduce(DataFrame.unionAll, counts)


def missing_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per event hour and column."""
    return P.missing_map(_txns(spark, base_dir), F.floor(F.col("Time") / 3600).cast("long"))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct present values per column."""
    return P.distinct_counts(_txns(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog distinct-value estimates per column."""
    return P.approx_distinct_counts(_txns(spark, base_dir))


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per raw transaction column."""
    return P.profile(_txns(spark, base_dir))
