"""Exact ranks and running totals without sending a whole group to one task.

A window ``partitionBy(label).orderBy(...)`` puts every row of a label (half
the table for a binary label) into a single task. Instead rows are first cut
into ordered buckets: per (group, bucket) totals form a small table whose
prefix sums give each bucket's offset, and the fine-grained window then only
spans one (group, bucket) slice. Results are identical to a single ordered
pass; bucket edges only affect balance.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000
MOST_EDGES = 1 << 12


def _ordered(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def running_totals(df: DataFrame, group_cols: Sequence[str], bucket_col: str, order_cols: Sequence[str],
                   value_cols: Sequence[str], descending: bool = False, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums ``cum_<v>`` of ``value_cols`` per group.

    Rows are ordered by ``bucket_col`` then ``order_cols`` (both descending when
    ``descending``); the bucket must be monotone in the order. Rows tied on the
    full order are summed one after another, so callers pass unique orders
    (aggregate ties first, or add a key column).
    """
    group_cols = list(group_cols)
    totals = df.groupBy(*group_cols, bucket_col).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    bucket_order = Window.partitionBy(*group_cols).orderBy(*_ordered([bucket_col], descending)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, bucket_col,
                            *[F.coalesce(F.sum(f"_tot_{v}").over(bucket_order), F.lit(0)).alias(f"_off_{v}")
                              for v in value_cols])
    # The offsets table has one row per (group, bucket); adaptive execution
    # broadcasts it when its measured size allows and shuffles otherwise.
    joined = df.join(offsets, on=[*group_cols, bucket_col], how="inner")
    in_bucket = Window.partitionBy(*group_cols, bucket_col).orderBy(*_ordered(order_cols, descending)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(*df.columns,
                        *[(F.col(f"_off_{v}") + F.sum(v).over(in_bucket)).alias(f"{prefix}{v}") for v in value_cols])
    return out


def hash_key(seed: int | str, key_cols: Sequence[str]) -> Column:
    """A repeatable pseudo-random 64-bit order of rows for a seed, independent of partitioning."""
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in key_cols])


def random_rank(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int | str,
                rows: int, rank_col: str = "rank") -> DataFrame:
    """1-based rank of each row within its group in a seeded random order.

    The order is the unsigned value of ``xxhash64(seed, key)``, then the key;
    the top bits of the hash form the buckets, of which there are more the more
    ``rows`` the table has.
    """
    bits = (rows // ROWS_PER_BUCKET).bit_length()
    h = "_h"
    b = "_hb"
    staged = df.withColumn(h, hash_key(seed, key_cols)) \
        .withColumn(b, F.shiftrightunsigned(F.col(h), 64 - bits) if bits else F.lit(0)) \
        .withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(staged, group_cols, b, [h, *key_cols], ["_one"], prefix="_cum")
    return ranked.withColumnRenamed("_cum_one", rank_col).drop(h, b, "_one")


def with_balanced_buckets(df: DataFrame, value_col: str, bucket_col: str) -> DataFrame:
    """Add a bucket index that never decreases with a double column, with about equally many rows in each bucket.

    The edges are approximate quantiles, so they follow the values however
    closely these lie together; their number grows with the rows. ``df`` should be
    stored, as it is read up to three times. Rows are expected to have a value.
    """
    parts = min(MOST_EDGES, math.ceil(df.count() / ROWS_PER_BUCKET))
    if parts <= 1:
        return df.withColumn(bucket_col, F.lit(0.0))
    edges = df.approxQuantile(value_col, [i / parts for i in range(1, parts)], 0.25 / parts)
    splits = [-math.inf, *sorted({e for e in edges if math.isfinite(e)}), math.inf]
    return Bucketizer(splits=splits, inputCol=value_col, outputCol=bucket_col).transform(df) if len(splits) > 2 \
        else df.withColumn(bucket_col, F.lit(0.0))


def value_bucket(c: str | Column, bits: int = 12) -> Column:
    """A bucket index that never decreases as a double column grows, with no pre-pass.

    Buckets are log-scaled distances: from 0 up to one half, from 1 between one
    half and 1, and from 0 again beyond. Probabilities piled up near either end
    therefore land in many buckets. For values far from 0 that lie close
    together, such as ids, pass their distance from the minimum. NaN and NULL
    give NULL.
    """
    x = F.col(c) if isinstance(c, str) else c
    steps = 1 << bits
    size = F.least(F.abs(x), F.lit(sys.float_info.max))
    # The smallest double is 2^-1074, and 1 - x is at least 2^-53 below 1.
    key = (F.when(size <= 0.5, F.floor(F.log2(size) * steps))
           .when(size < 1, -F.floor(F.log2(1 - size) * steps))
           .otherwise(F.floor(F.log2(size) * steps) + 54 * steps)) + 1075 * steps
    return (F.when(F.isnan(x), F.lit(None)).when(x == 0, F.lit(0))
            .when(x > 0, key).otherwise(-key).cast("long"))
