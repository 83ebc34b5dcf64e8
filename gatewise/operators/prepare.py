"""Feature scaling, exact stratified splitting and sampling, class weights and minibatches.

Sizes are exact: per-class quotas come from a class-count table (one row per
label) and rows are ranked inside their class in a seeded pseudo-random order
(:func:`gatewise.functions.ordering.random_rank`). Results repeat for a seed
and do not depend on how the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewise.functions.columns import nan_to_null
from gatewise.functions.ordering import random_rank

SPLITS = ("train", "val", "test")


def fit_minmax(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, min, max) over values that are neither NULL nor NaN; both NULL when there are none."""
    wide = df.agg(*[F.struct(F.min(nan_to_null(c)).alias("min"), F.max(nan_to_null(c)).alias("max")).alias(c)
                    for c in features])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`.min").alias("min"),
                                                   F.col(f"`{c}`.max").alias("max")) for c in features])))


def minmax_expr(column: str, lo: float | None, hi: float | None) -> F.Column:
    """(x - min) / (max - min); 0 when max = min; NULL and NaN stay NULL; nothing is clipped."""
    x = nan_to_null(F.col(column).cast("double"))
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def apply_minmax(df: DataFrame, scaler: Sequence[tuple[str, float | None, float | None]],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Scale the scaler's features (in scaler order) and keep the ``keep`` columns as they are.

    ``scaler`` is the small (feature, min, max) list of a fitted or stored
    scaler: one entry per feature.
    """
    return df.select(*keep, *[minmax_expr(f, lo, hi).alias(f) for f, lo, hi in scaler])


def normalise_ratios(ratios: Sequence[float]) -> tuple[float, float, float]:
    """Train, validation and test shares, renormalised when their sum is off by more than 0.001."""
    train, val, test = ratios
    total = train + val + test
    if abs(total - 1.0) > 0.001:
        return train / total, val / total, test / total
    return train, val, test


def _share(kept: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``kept`` rows among classes in proportion to ``counts``.

    Each class gets floor(kept n_c / m); the remaining rows go one each to the
    classes with the largest remainders, ties to the lower class.
    """
    m = sum(counts.values())
    if m == 0:
        return {c: 0 for c in counts}
    base = {c: kept * n // m for c, n in counts.items()}
    rest = kept - sum(base.values())
    order = sorted(counts, key=lambda c: (-(kept * counts[c] % m), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def split_quotas(counts: dict[int, int], ratios: Sequence[float] = (0.7, 0.15, 0.15)) -> dict[int, dict[str, int]]:
    """Exact per-class sizes of a train/validation/test split.

    Test is cut first: n_test = ceil(test share * n); validation then takes
    ceil(val / (train + val) * (n - n_test)) of the rest. At each stage the
    kept side is shared among classes by :func:`_share`.
    """
    train_r, val_r, test_r = normalise_ratios(ratios)
    n = sum(counts.values())
    n_test = math.ceil(test_r * n)
    kept1 = _share(n - n_test, counts)
    rest = n - n_test
    n_val = math.ceil(val_r / (train_r + val_r) * rest)
    kept2 = _share(rest - n_val, kept1)
    return {c: {"test": counts[c] - kept1[c], "val": kept1[c] - kept2[c], "train": kept2[c]} for c in counts}


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value: one small row per class reaches the driver."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_split(df: DataFrame, label: str, key: str, ratios: Sequence[float] = (0.7, 0.15, 0.15),
                     seed: int = 42) -> DataFrame:
    """Add ``split`` (train, val or test) with exact per-class sizes."""
    counts = class_counts(df, label)
    quotas = split_quotas(counts, ratios)
    spark = df.sparkSession
    quota_df = spark.createDataFrame([(c, q["test"], q["val"]) for c, q in quotas.items()],
                                     f"{label} int, _n_test long, _n_val long")
    ranked = random_rank(df, [label], [key], seed, sum(counts.values()), "_rank")
    # One row per class: a broadcast of known, tiny size.
    joined = ranked.join(F.broadcast(quota_df), label)
    split = (F.when(F.col("_rank") <= F.col("_n_test"), F.lit("test"))
             .when(F.col("_rank") <= F.col("_n_test") + F.col("_n_val"), F.lit("val"))
             .otherwise(F.lit("train")))
    return joined.withColumn("split", split).drop("_rank", "_n_test", "_n_val")


def split_summary(split_df: DataFrame, label: str) -> DataFrame:
    """(split, label, n, pct): per split and class, per split, and the grand total as split 'total'."""
    rolled = split_df.rollup("split", label).agg(F.count(F.lit(1)).alias("n"), F.grouping("split").alias("_g"))
    # At most (splits + 1) x (classes + 1) rows: the grand total comes from a window over them.
    total = F.max(F.when(F.col("_g") == 1, F.col("n"))).over(Window.partitionBy())
    return rolled.select(F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("split")).alias("split"),
                         F.col(label), "n", (F.col("n") * 100.0 / total).alias("pct"))


def stratified_sample(df: DataFrame, label: str, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Exactly round-half-to-even(fraction * n_c) rows of every class, without replacement."""
    labelled = df.filter(F.col(label).isNotNull())
    counts = class_counts(labelled, label)
    # One row per class; adaptive execution broadcasts it.
    sizes = df.sparkSession.createDataFrame([(c, round(n * float(fraction))) for c, n in counts.items()],
                                            f"{label} {df.schema[label].dataType.simpleString()}, _quota long")
    ranked = random_rank(labelled, [label], [key], seed, sum(counts.values()), "_rank")
    return ranked.join(sizes, label).filter(F.col("_rank") <= F.col("_quota")).drop("_rank", "_quota")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, n, weight) with the balanced weight n / (C n_c)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The count table has one row per class, so a window over all of it is tiny.
    everything = Window.partitionBy()
    return counts.select(label, "n", (F.sum("n").over(everything)
                                      / (F.count(F.lit(1)).over(everything) * F.col("n"))).alias("weight"))


def assign_batches(df: DataFrame, key: str, batch_size: int = 64, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Add ``batch`` = floor((position - 1) / batch_size) in an order shuffled by seed and epoch."""
    ranked = random_rank(df, [], [key], f"{seed}:{epoch}", df.count(), "_pos")
    return ranked.withColumn("batch", F.floor((F.col("_pos") - 1) / batch_size).cast("long")).drop("_pos")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """(label, n, pct) per label value, NULL being its own value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (F.col("n") * 100.0 / total).alias("pct"))


def feature_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(column, min, max, n) per feature over values that are neither NULL nor NaN."""
    wide = df.agg(*[F.struct(F.min(nan_to_null(c)).alias("min"), F.max(nan_to_null(c)).alias("max"),
                             F.count(nan_to_null(c)).alias("n")).alias(c) for c in features])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`.min").alias("min"),
                                                   F.col(f"`{c}`.max").alias("max"), F.col(f"`{c}`.n").alias("n"))
                                          for c in features])))
