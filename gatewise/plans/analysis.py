"""Multivariate analysis and feature-distribution jobs over current transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise import LABEL, MODEL_FEATURES
from gatewise.functions.columns import event_day
from gatewise.operators import correlation as C
from gatewise.operators import distribution as D
from gatewise.session import stored
from gatewise.sources.tables import current_transactions, labelled_transactions, read_table

# Numeric transaction columns in table order, identifiers excluded.
ANALYSIS_COLUMNS = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", LABEL]
CANDIDATES = [*[f"V{i}" for i in range(1, 29)], "Amount"]


def _current(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return current_transactions(read_table(spark, base_dir, "card_txns"), columns)


def _stored(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Current transactions written once, for statistics that read them twice."""
    return stored(_current(spark, base_dir, columns), "current-transactions")


def _corr(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.correlation_matrix(_stored(spark, base_dir, ANALYSIS_COLUMNS), ANALYSIS_COLUMNS)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every column pair on pairwise-complete rows."""
    return _corr(spark, base_dir).select("a", "b", "n", "r")


def correlation_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sided p-values of the pairwise correlations, masked at 0.05."""
    return C.correlation_significance(_corr(spark, base_dir)).select("a", "b", "n", "r", "p", "significant")


def high_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column pairs with |r| >= 0.7, strongest first."""
    return C.high_correlations(_corr(spark, base_dir)).select("rank", "a", "b", "r")


def classify_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongly correlated pairs labelled by strength and direction."""
    return C.classify_correlations(_corr(spark, base_dir))


def top_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight columns of highest sample variance."""
    return C.top_variance(_current(spark, base_dir, ANALYSIS_COLUMNS), ANALYSIS_COLUMNS, 8)


def rank_features_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve candidates most correlated with the fraud label."""
    labelled = labelled_transactions(read_table(spark, base_dir, "card_txns"), CANDIDATES)
    return C.rank_by_label_correlation(labelled, CANDIDATES, LABEL, 12)


def feature_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-bin equal-width histograms of the model features."""
    return D.histograms(_stored(spark, base_dir, MODEL_FEATURES), MODEL_FEATURES, 20)


def pair_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """20 x 20 bin counts of every model-feature pair."""
    return D.pair_density(_stored(spark, base_dir, MODEL_FEATURES), MODEL_FEATURES, 20)


def feature_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel densities of the model features on 200-point grids."""
    return D.kernel_density(_stored(spark, base_dir, MODEL_FEATURES), MODEL_FEATURES, 200)


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of the model features."""
    return D.approx_quantiles(_current(spark, base_dir, MODEL_FEATURES), MODEL_FEATURES,
                              [0.01, 0.25, 0.5, 0.75, 0.99])


def scaler_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, event day and feature: values outside the model's fitted scaler range."""
    bundles = read_table(spark, base_dir, "model_bundles")
    scalers = bundles.select("model_id", F.inline("scaler")).select("model_id", "feature", "min", "max")
    features = [r["feature"] for r in scalers.select("feature").distinct().collect()]
    cur = _current(spark, base_dir, list(dict.fromkeys(["Time", *features]))).withColumn("day", event_day("Time"))
    return D.range_drift(cur, scalers, ["day"]).select(
        "model_id", "day", "feature", "n", "n_below", "n_above", "share_out")
