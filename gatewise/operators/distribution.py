"""Value distributions of features: histograms, 2-D bin counts, kernel
densities, approximate quantiles and range drift."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.functions.columns import nan_to_null


def _ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Per-column (min, max) over present values: one small row reaches the driver."""
    row = df.agg(*[F.struct(F.min(nan_to_null(c)).alias("lo"), F.max(nan_to_null(c)).alias("hi")).alias(c)
                   for c in columns]).first()
    return {c: (row[c]["lo"], row[c]["hi"]) for c in columns}


def equal_width_bin(column: str, lo: float | None, hi: float | None, bins: int) -> Column:
    """floor(bins (x - min) / (max - min)); the maximum in the last bin; 0 for a constant column."""
    x = nan_to_null(F.col(column).cast("double"))
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    b = F.floor(F.lit(float(bins)) * (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo)))
    # least() skips NULL, so missing values are kept NULL explicitly.
    return F.when(x.isNotNull(), F.least(b, F.lit(bins - 1))).cast("int")


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """(column, bin, lo, hi, n): equal-width bins between each column's min and max, empty bins included."""
    columns = list(columns)
    ranges = _ranges(df, columns)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"),
                                                 equal_width_bin(c, *ranges[c], bins).alias("bin"))
                                        for c in columns]))).filter(F.col("bin").isNotNull())
    counts = long.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid_rows = []
    for c in columns:
        lo, hi = ranges[c]
        if lo is None:
            continue
        w = (hi - lo) / bins
        grid_rows += [(c, k, lo + k * w, lo + (k + 1) * w) for k in range(bins)]
    grid = spark.createDataFrame(grid_rows, "column string, bin int, lo double, hi double")
    return grid.join(counts, ["column", "bin"], "left").fillna(0, subset=["n"]) \
        .select("column", "bin", "lo", "hi", F.col("n").cast("long").alias("n"))


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """(a, b, bin_a, bin_b, n) for every pair a before b, over rows where both are present.

    Each row expands to its pairs inside the scan stage; the partial
    aggregation collapses them to at most pairs x bins^2 groups per task
    before anything is shuffled.
    """
    columns = list(columns)
    ranges = _ranges(df, columns)
    binned = df.select(*[equal_width_bin(c, *ranges[c], bins).alias(c) for c in columns])
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
             for i, a in enumerate(columns) for b in columns[i + 1:]]
    long = binned.select(F.inline(F.array(*pairs))).filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long.groupBy("a", "b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


_BINS_PER_BANDWIDTH, _TERMS = 16, 12


def kernel_density(df: DataFrame, columns: Sequence[str], grid: int = 200) -> DataFrame:
    """(column, point, x, density): Gaussian kernel density with Scott's bandwidth s n^(-1/5).

    The grid runs from min - 3h to max + 3h. Values are first summed up in bins of
    h / 16 as powers of their distance from the bin's centre. A Hermite series turns
    these sums into the kernels of all values of a bin at once, so the cost at the
    grid points doesn't grow with the rows. The densities differ from the sum
    over single values by rounding only. Columns with fewer than two values, or
    only equal ones, give no rows.
    """
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    stats = values.agg(*[F.struct(F.count(c).alias("n"), F.stddev_samp(c).alias("s"), F.min(c).alias("lo"),
                                  F.max(c).alias("hi")).alias(c) for c in columns]).first()
    fitted, cells = {}, []
    for c in columns:
        n, s, lo, hi = stats[c]
        if n >= 2 and s > 0:
            h = s * n ** -0.2
            fitted[c] = (n, h, lo, np.linspace(lo - 3 * h, hi + 3 * h, grid))
            place = (F.col(c) - lo) / h * _BINS_PER_BANDWIDTH
            cells.append(F.struct(F.lit(c).alias("column"), F.floor(place).alias("bin"),
                                  ((place - F.floor(place) - 0.5) / _BINS_PER_BANDWIDTH).alias("t")))
    result = "column string, point int, x double, density double"
    if not fitted:
        return df.sparkSession.createDataFrame([], result)
    sums = [F.sum(F.pow("t", F.lit(k)) / math.factorial(k)).alias(f"m{k}") for k in range(_TERMS)]
    bins = values.select(F.inline(F.array(*cells))).filter(F.col("bin").isNotNull()).groupBy("column", "bin").agg(*sums)

    def kernel_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c, part in batch.groupby("column"):
                n, h, lo, x = fitted[c]
                u = (x[:, None] - lo) / h - (part["bin"].to_numpy() + 0.5) / _BINS_PER_BANDWIDTH
                before, now, total = np.zeros_like(u), np.exp(-0.5 * u * u), np.zeros(grid)
                for k in range(_TERMS):  # Hermite polynomials times the kernel
                    total += now @ part[f"m{k}"].to_numpy()
                    before, now = now, u * now - k * before
                yield pd.DataFrame({"column": c, "point": np.arange(grid), "x": x,
                                    "density": total / (n * h * math.sqrt(2 * math.pi))})

    return bins.mapInPandas(kernel_sums, result).groupBy("column", "point", "x").agg(F.sum("density").alias("density"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """(column, n, p...) from Greenwald-Khanna sketches; rank error at most n / accuracy."""
    columns = list(columns)
    names = [f"p{round(q * 100):02d}" for q in probs]
    wide = df.agg(*[F.struct(F.count(nan_to_null(c)).alias("n"),
                             F.percentile_approx(nan_to_null(c), list(probs), accuracy).alias("q")).alias(c)
                    for c in columns])
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`.n").alias("n"),
                                                   F.col(f"`{c}`.q").alias("q")) for c in columns])))
    return long.select("column", "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def range_drift(df: DataFrame, scalers: DataFrame, by: Sequence[str]) -> DataFrame:
    """(model_id, by..., feature, n, n_below, n_above, share_out).

    ``scalers`` holds (model_id, feature, min, max) rows of stored scalers. A
    feature that ``df`` lacks is an error.
    """
    features = [r["feature"] for r in scalers.select("feature").distinct().collect()]
    if missing := sorted(set(features) - set(df.columns)):
        raise ValueError(f"the table lacks scaled features: {', '.join(missing)}")
    long = df.select(*by, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                      nan_to_null(F.col(f).cast("double")).alias("v"))
                                             for f in features])))
    joined = long.join(scalers, "feature")
    agg = joined.groupBy("model_id", *by, "feature").agg(
        F.count("v").alias("n"), F.count_if(F.col("v") < F.col("min")).alias("n_below"),
        F.count_if(F.col("v") > F.col("max")).alias("n_above"))
    return agg.withColumn("share_out", F.when(F.col("n") > 0, (F.col("n_below") + F.col("n_above")) / F.col("n")))
