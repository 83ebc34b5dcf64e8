"""Exact quantiles of many columns without sorting or shuffling their values.

The first pass over the rows takes the range and a quantile sketch of every
column. The sketch encloses each wanted rank between two values that few rows lie
between. Each later pass counts the values around the ranks in slices: one slice
for each value where few are left, equal ones otherwise. Tasks add up their own
rows first, so a pass shuffles a few thousand counts however many rows there are.
Two passes do for a million rows and about four for a billion. A poor sketch costs
passes and never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 1024
LISTED = 1024  # stretches of at most about this many rows are counted value by value
SKETCH_ACCURACY = 10_000


class Range(NamedTuple):
    """Number of present values of a column, the least and largest of them, and (share of rows, value) marks of a sketch."""

    count: int
    low: float | None
    high: float | None
    marks: tuple[tuple[float, float], ...] = ()


class _Stretch(NamedTuple):
    """The values of a column from ``low`` to ``high``, without the two ends if ``open``."""

    column: int
    low: float
    high: float
    open: bool
    listed: bool


def _cells(df: DataFrame, values: Mapping[int, Column]) -> DataFrame:
    """(column, value) of every row; the plans over it stay small however many columns there are."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("column"), v.alias("value")) for i, v in values.items()])))


def value_ranges(df: DataFrame, values: Mapping[str, Column], probs: Sequence[float] = ()) -> dict[str, Range]:
    """Count, minimum and maximum of each column in one aggregation, with sketch marks around the quantiles ``probs``.

    All columns are of one type.
    """
    if not values:
        return {}
    step = 2 / SKETCH_ACCURACY
    near = sorted({min(1.0, max(0.0, q + d)) for q in probs for d in (-step, step)})
    marks = F.percentile_approx("value", near, SKETCH_ACCURACY) if near else F.lit(None)
    rows = _cells(df, dict(enumerate(values.values()))).groupBy("column") \
        .agg(F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), marks.alias("marks")).collect()
    found = {r["column"]: Range(r["n"], r["low"], r["high"], tuple(zip(near, r["marks"] or ()))) for r in rows}
    return {name: found.get(i, Range(0, None, None)) for i, name in enumerate(values)}


def exact_quantiles(df: DataFrame, values: Mapping[str, Column], probs: Sequence[float],
                    ranges: Mapping[str, Range] | None = None) -> dict[str, list[float | None]]:
    """For each name, the quantiles of its double column at position q (n - 1), interpolated linearly.

    Nulls are left out, and NaN isn't expected. A column without values gives
    nulls. ``ranges``, taken for the same ``probs``, saves the first pass.
    """
    ranges = ranges or value_ranges(df, values, probs)
    names = list(values)
    wanted = {(i, f(q * (ranges[name].count - 1))) for i, name in enumerate(names) if ranges[name].count
              for q in probs for f in (math.floor, math.ceil)}
    found: dict[tuple[int, int], float] = {}
    stretches = {(i, 0): _between_marks(i, ranges[names[i]]) for i in {i for i, _ in wanted}}
    while stretches:
        counts = _count_slices(df, list(values.values()), [s for group in stretches.values() for s in group])
        closer = {}
        for column, rank in wanted - found.keys():
            start = max(before for i, before in stretches if i == column and before <= rank)
            group, before = stretches[column, start], start
            for n, low, high in sorted((c for s in group for c in counts.get(s, ())), key=lambda c: c[1]):
                if rank < before + n:
                    if low == high:
                        found[column, rank] = low
                    else:
                        closer[column, before] = [_Stretch(column, low, high, False, n <= LISTED)]
                    break
                before += n
        stretches = closer
    out: dict[str, list[float | None]] = {}
    for i, name in enumerate(names):
        places = [q * (ranges[name].count - 1) for q in probs] if ranges[name].count else []
        pairs = [(found[i, math.floor(p)], found[i, math.ceil(p)], p - math.floor(p)) for p in places]
        out[name] = [a if a == b else a + (b - a) * part for a, b, part in pairs] or [None] * len(probs)
    return out


def _between_marks(column: int, values: Range) -> list[_Stretch]:
    """The whole range of a column, cut at the marks; each mark is a stretch of its own."""
    marks = [(0.0, values.low), *values.marks, (1.0, values.high)]
    ends = [_Stretch(column, v, v, False, False) for v in sorted({v for _, v in marks})]
    between = [_Stretch(column, a, b, True, (q - p + 2 / SKETCH_ACCURACY) * values.count <= LISTED)
               for (p, a), (q, b) in zip(marks, marks[1:]) if a < b]
    return ends + between


def _count_slices(df: DataFrame, values: Sequence[Column],
                  stretches: Sequence[_Stretch]) -> dict[_Stretch, list[tuple[int, float, float]]]:
    """(count, minimum, maximum) of each filled slice of each stretch.

    The stretches are joined as a small table, so every pass runs the same compiled plan.
    """
    rows = _cells(df, {i: values[i] for i in sorted({s.column for s in stretches})})
    # Halves keep the width of the widest stretches finite.
    table = df.sparkSession.createDataFrame(
        [(i, *s, 0.5 if math.isinf(s.high - s.low) else 1.0) for i, s in enumerate(stretches)],
        "stretch int, column int, low double, high double, open boolean, listed boolean, scale double")
    value, low, high, scale = (F.col(c) for c in ("value", "low", "high", "scale"))
    inside = F.when(F.col("open"), (value > low) & (value < high)).otherwise((value >= low) & (value <= high))
    share = (value * scale - low * scale) / (high * scale - low * scale)
    infinite = F.lit(math.inf)
    place = (F.when(F.col("listed"), value).when(F.col("open") | (low == high), 0.0)
             .when((low == -infinite) | (high == infinite),  # infinite ends have slices of their own
                   F.when(F.abs(value) == infinite, value).otherwise(F.signum(value)))
             .otherwise(F.least(F.floor(share * SLICES), F.lit(SLICES - 1)).cast("double")))
    counted = rows.join(F.broadcast(table).withColumnRenamed("column", "_column"), (F.col("column") == F.col("_column")) & inside) \
        .groupBy("stretch", place.alias("place")) \
        .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    out: dict[_Stretch, list[tuple[int, float, float]]] = {}
    for row in counted:
        out.setdefault(stretches[row["stretch"]], []).append((row["n"], row["low"], row["high"]))
    return out
