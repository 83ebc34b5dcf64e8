"""Table profiling: types, missing values, distinct values and numeric summaries.

Missing means NULL, or NaN in floating columns. Wide statistics are computed
in one aggregation over the table, exact quantiles in a few. Distinct values are
counted on the long form (column, value), which Spark combines map-side before
shuffling, or with bitmaps where whole numbers fill their range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewise.functions.columns import is_missing, nan_to_null, type_class
from gatewise.operators.quantiles import exact_quantiles, value_ranges


class EmptyInputError(ValueError):
    """Raised when a profile is requested for a table without rows."""


def _schema_rows(df: DataFrame) -> list[tuple[int, str, str, str]]:
    return [(i, f.name, f.dataType.simpleString(), type_class(f.dataType)) for i, f in enumerate(df.schema.fields)]


WHOLE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.TimestampType, T.TimestampNTZType, T.DateType)


def _whole(df: DataFrame, name: str) -> Column:
    """A column of ``WHOLE_TYPES`` as a long; large numbers keep every digit."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("long")
    return F.col(name).cast("long")


def _comparable(df: DataFrame, name: str) -> Column:
    """A double view of a column for value comparisons: NaN as NULL, timestamps as microseconds."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name)).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("double")
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return F.col(name)
    return nan_to_null(F.col(name).cast("double"))


def non_missing_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and per column the count of present values (column name as field)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(~is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields]
    return df.agg(*aggs)


def _per_column(wide: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    """(column, <value>) from a one-row frame with one field per column."""
    return wide.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column"), F.col(f"`{n}`").alias(value))
                                          for n in names])))


def column_info(df: DataFrame) -> DataFrame:
    """(position, column, type, non_null) in table order."""
    spark = df.sparkSession
    meta = spark.createDataFrame(_schema_rows(df), "position int, column string, type string, type_class string")
    counts = _per_column(non_missing_counts(df), df.columns, "non_null")
    return meta.join(counts, "column").select("position", "column", "type", "non_null")


def table_overview(df: DataFrame) -> DataFrame:
    """(metric, value): rows, columns, missing cells, column counts per type class and per type.

    Raises :class:`EmptyInputError` when the table has no rows.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    missing = sum((F.count_if(is_missing(f.name, f.dataType)) for f in fields), F.lit(0).cast("long"))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells")).first()
    if agg["rows"] == 0:
        raise EmptyInputError("table has no rows; nothing to profile")
    classes = [type_class(f.dataType) for f in fields]
    types: dict[str, int] = {}
    for f in fields:
        types[f.dataType.simpleString()] = types.get(f.dataType.simpleString(), 0) + 1
    rows = [("rows", agg["rows"]), ("columns", len(fields)), ("missing_cells", agg["missing_cells"]),
            ("numeric_columns", classes.count("numeric")), ("categorical_columns", classes.count("categorical")),
            ("datetime_columns", classes.count("datetime"))]
    rows += [(f"type:{t}", n) for t, n in types.items()]
    return spark.createDataFrame(rows, "metric string, value bigint")


def missing_counts(df: DataFrame, kind: str | None = None) -> DataFrame:
    """(column, type_class, missing, pct) for columns with at least one missing cell.

    ``kind`` limits the count to one type class: numeric, categorical, datetime or other.
    """
    fields = [f for f in df.schema.fields if kind in (None, type_class(f.dataType))]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in fields])
    long = wide.select("_rows", F.inline(F.array(*[F.struct(
        F.lit(f.name).alias("column"), F.lit(type_class(f.dataType)).alias("type_class"),
        F.col(f"`{f.name}`").alias("missing")) for f in fields])))
    return long.filter(F.col("missing") > 0).select(
        "column", "type_class", "missing", (F.col("missing") * 100.0 / F.col("_rows")).alias("pct"))


def missing_map(df: DataFrame, bucket: Column) -> DataFrame:
    """(bucket, column, rows, missing) for every column, per value of ``bucket``."""
    fields = df.schema.fields
    wide = df.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in fields])
    return wide.select("bucket", F.col("_rows").alias("rows"), F.inline(F.array(
        *[F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").alias("missing")) for f in fields]))) \
        .select("bucket", "column", "rows", "missing")


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) for present values: whole numbers and times as longs, other numbers as doubles."""
    whole = [c for c in columns if isinstance(df.schema[c].dataType, WHOLE_TYPES)]
    numeric = [c for c in columns if c not in whole and not isinstance(df.schema[c].dataType, (T.StringType, T.BooleanType))]
    text = [c for c in columns if c not in whole and c not in numeric]
    parts = []
    if whole:
        parts.append(df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), _whole(df, c).alias("value"))
                                                  for c in whole]))).filter(F.col("value").isNotNull()))
    if numeric:
        parts.append(df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), _comparable(df, c).alias("value"))
                                                  for c in numeric]))).filter(F.col("value").isNotNull()))
    if text:
        parts.append(df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                                  for c in text]))).filter(F.col("value").isNotNull()))
    return parts


def _dense_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Distinct values of those whole-number columns that fill their range well enough, counted with bitmaps.

    A bitmap takes one bit for every number between the least and the largest
    value. It is used where that is less than the values themselves would take,
    so ids are counted without sending each of them through a shuffle.
    """
    whole = {c: _whole(df, c) for c in columns if isinstance(df.schema[c].dataType, WHOLE_TYPES)}
    ranges = value_ranges(df, whole) if whole else {}
    dense = {c: r for c, r in ranges.items() if r.count and r.high - r.low < 64 * r.count}
    if not dense:
        return {}
    cells = F.array(*[F.struct(F.lit(c).alias("column"), (whole[c] - F.lit(r.low) + 1).alias("value")) for c, r in dense.items()])
    bits = df.select(F.inline(cells)).filter(F.col("value").isNotNull()) \
        .groupBy("column", F.bitmap_bucket_number("value").alias("part")) \
        .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("value"))).alias("n"))
    return {r["column"]: r["n"] for r in bits.groupBy("column").agg(F.sum("n").alias("n")).collect()}


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, n_unique): distinct present values; -0.0 equals 0.0, repeats add nothing."""
    columns = list(columns or df.columns)
    dense = _dense_counts(df, columns)
    out = df.sparkSession.createDataFrame(list(dense.items()), "column string, n_unique long")
    for part in _long_values(df, [c for c in columns if c not in dense]):
        counted = part.select("column", "value").distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))
        out = out.unionByName(counted)
    present = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return present.join(out, "column", "left").fillna(0, subset=["n_unique"])


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.005) -> DataFrame:
    """(column, n_unique_approx) from one HyperLogLog++ sketch per column.

    Cells are unpivoted to (column, value) and sketched per column, so each
    task keeps one small sketch per column and only sketches are shuffled.
    """
    columns = list(columns or df.columns)
    out = None
    for part in _long_values(df, columns):
        sketched = part.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("n_unique_approx"))
        out = sketched if out is None else out.unionByName(sketched)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(out, "column", "left").fillna(0, subset=["n_unique_approx"])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if type_class(f.dataType) == "numeric"]


def numeric_summary(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """(column, count, mean, std, min, max, q<i>...) over present values, from a few passes over the rows.

    Only sums and counts are shuffled, never the values. Mean and variance are
    summed over values shifted by the column minimum, so large identifiers keep
    their digits and the squares do not cancel.
    """
    values = {name: _comparable(df, name) for name in columns}
    ranges = value_ranges(df, values, probs)
    quantiles = exact_quantiles(df, values, probs, ranges)
    some = [name for name in columns if ranges[name].count]
    shifted = [values[name] - F.lit(ranges[name].low) for name in some]
    sums = df.agg(*[F.sum(x) for x in shifted], *[F.sum(x * x) for x in shifted]).first() if some else ()
    rows = []
    for name in columns:
        n, low, high, _ = ranges[name]
        mean = std = None
        if n:
            first, second = sums[some.index(name)], sums[some.index(name) + len(some)]
            mean = low + first / n
            variance = (second - first * first / n) / (n - 1) if n > 1 else None
            std = None if variance is None else math.sqrt(0.0 if variance < 0 else variance)
        rows.append((name, n, mean, std, low, high, *quantiles[name]))
    fields = ", ".join(f"{c} double" for c in ("mean", "std", "min", "max", *[f"q{i}" for i in range(len(probs))]))
    return df.sparkSession.createDataFrame(rows, f"column string, count long, {fields}")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, count, mean, std, min, p25, p50, p75, max) over present values."""
    return numeric_summary(df, list(columns or numeric_columns(df))).select(
        "column", "count", "mean", "std", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
        F.col("q2").alias("p75"), "max")


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, count, unique, top, freq); ``top`` ties go to the lowest value."""
    columns = list(columns or [f.name for f in df.schema.fields if type_class(f.dataType) == "categorical"])
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                        for c in columns]))).filter(F.col("value").isNotNull())
    freq = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    # Highest frequency first, then the lowest value in binary string order.
    summary = freq.groupBy("column").agg(
        F.sum("freq").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("value", "freq"), F.struct(-F.col("freq"), F.col("value").cast("binary"))).alias("_top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(summary, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("_top.value").alias("top"), F.col("_top.freq").alias("freq"))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column, type, type_class, non_null, missing,
    n_unique, and mean, std, min, p50, max for numeric columns.

    Raises :class:`EmptyInputError` on a table without rows.
    """
    spark = df.sparkSession
    counts_row = non_missing_counts(df)
    first = counts_row.first()
    if first["rows"] == 0:
        raise EmptyInputError("table has no rows; nothing to profile")
    rows = first["rows"]
    meta = spark.createDataFrame(_schema_rows(df), "position int, column string, type string, type_class string")
    counts = spark.createDataFrame([(c, first[c]) for c in df.columns], "column string, non_null long")
    distinct = distinct_counts(df)
    stats = numeric_summary(df, numeric_columns(df), [0.5]) \
        .select("column", "mean", "std", "min", F.col("q0").alias("p50"), "max")
    return (meta.join(counts, "column").join(distinct, "column", "left").join(stats, "column", "left")
            .select("position", "column", "type", "type_class", "non_null",
                    (F.lit(rows) - F.col("non_null")).alias("missing"), "n_unique", "mean", "std", "min", "p50", "max"))
