"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event times are whole seconds since 2026-03-01 00:00 UTC; this is that
# instant as Unix seconds.
EVENT_EPOCH_SECONDS = 1772323200

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
DATETIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_class(dtype: T.DataType) -> str:
    """numeric, categorical, datetime or other, as the profile reports it."""
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    if isinstance(dtype, DATETIME_TYPES):
        return "datetime"
    return "other"


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def nan_to_null(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """NaN becomes NULL, so that NULL is the one missing marker downstream."""
    column = col_of(c)
    if dtype is not None and not isinstance(dtype, FLOATING_TYPES):
        return column
    return F.when(F.isnan(column), F.lit(None)).otherwise(column)


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """True for NULL, and for NaN in floating columns."""
    column = col_of(c)
    if isinstance(dtype, FLOATING_TYPES):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def present(c: str | Column, dtype: T.DataType) -> Column:
    return ~is_missing(c, dtype)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 (or either side is NULL)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def argmax(probs: str | Column) -> Column:
    """0-based index of the largest element; the first index wins ties."""
    p = col_of(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def event_time(time_seconds: str | Column) -> Column:
    """Event timestamp from seconds since the 2026-03-01 epoch."""
    return F.timestamp_seconds(F.lit(EVENT_EPOCH_SECONDS).cast("double") + col_of(time_seconds))


def event_day(time_seconds: str | Column) -> Column:
    """UTC calendar date of the event, whatever the session's time zone."""
    return _unix_day(EVENT_EPOCH_SECONDS + col_of(time_seconds))


def utc_day(timestamp: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return _unix_day(F.unix_seconds(col_of(timestamp)))


def _unix_day(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def unpivot_columns(df: DataFrame, keep: list[str], columns: list[str], value_type: str = "double",
                    name: str = "column", value: str = "value") -> DataFrame:
    """Long form (keep..., column, value) of the listed columns, cast to one type."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in columns])
    return df.select(*keep, F.inline(pairs))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
