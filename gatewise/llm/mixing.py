"""Mixing sources to target weights under a time-varying curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.functions.ordering import running_totals
from gatewise.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
# How fast each weight of WEIGHTS grows over training: it starts at (1 - slope) and ends at (1 + slope) times itself.
SLOPES = (-0.5, 0.0, 0.5)
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 5_000


def word_count(text: str | Column) -> Column:
    """Number of words split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Targets per source from (source, size) rows: source, source_size, target and slope.

    Sources in code-point order (null last) take the weights in turn and share
    all words by them. No target exceeds ``max_passes`` times its source; what a
    full source leaves is shared among the others by weight, round by round.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    # The first character is a bucket that keeps the order of the names.
    bucket = F.coalesce(F.ascii("source"), F.lit(0x110000))
    ranked = running_totals(totals.withColumns({"bucket": bucket, "one": F.lit(1)}), [], "bucket", ["source"], ["one"])
    turn = ((F.col("cum_one") - 1) % len(weights)).cast("int")
    pick = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), turn)
    ranked = stored(ranked.select("source", "source_size", pick(weights).alias("weight"), pick(slopes).alias("slope"),
                                  (max_passes * F.col("source_size")).alias("most")), "sources")
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None  # words per unit of weight
    while True:
        free = F.col("most") > F.col("weight") * level
        left, weight, now_full = ranked.agg(F.sum(F.when(~free, F.col("most"))), F.sum(F.when(free, F.col("weight"))),
                                            F.count_if(~free)).first()
        if not weight or now_full == full:
            break
        level, full = (words - (left or 0)) / weight, now_full
    target = F.least(F.col("most").cast("double"), F.col("weight") * level)
    return ranked.select("source", "source_size", target.alias("target"), "slope")


def _planned(docs: DataFrame, keep: Sequence[str], id_col: str, source_col: str, text_col: str,
             weights: Sequence[float], slopes: Sequence[float], max_passes: int) -> DataFrame:
    """One row per document: ``kept`` (a struct of the columns to keep), its sizes, ``target``, and its ``reads``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.col(id_col).alias("id"),
                       F.struct(F.col(source_col).alias("source")).alias("key"),  # a struct, so null sources join too
                       word_count(F.col(text_col)).alias("size"), F.xxhash64(id_col, text_col).alias("order"))
    if text_col not in keep:
        rows = stored(rows, "sizes")
    plan = source_targets(rows.select("key.source", "size"), weights, slopes, max_passes) \
        .select(F.struct("source").alias("key"), "source_size", "target", "slope")
    # Hash buckets cut every source into pieces that are ordered apart, the more the more rows there are.
    bits = max(1, (rows.count() // ROWS_PER_SLICE).bit_length())
    rows = rows.withColumn("bucket", F.shiftrightunsigned("order", 64 - bits))
    placed = running_totals(rows, ["key"], "bucket", ["order", "id"], ["size"]).join(plan, "key")
    start, words, slope = F.col("cum_size") - F.col("size"), F.round("target").cast("long"), F.col("slope")
    reads = []
    for turn in range(max_passes):
        begin = start + turn * F.col("source_size")
        share = F.least(begin / F.greatest(words, F.lit(1)), F.lit(1.0))
        # Solves demand(t) = (1 - slope) t + slope t^2 = share, in the form that also holds for slope 0.
        position = 2 * share / ((1 - slope) + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))
        taken = F.greatest(F.least(F.col("size"), words - begin), F.lit(0))
        is_read = (F.col("size") == 0) if turn == 0 else F.lit(False)  # a text without words is read once
        reads.append(F.when(is_read | (taken > 0), F.struct(position.alias("position"), taken.alias("words"))))
    return placed.select("kept", "size", "source_size", "target", F.array_compact(F.array(*reads)).alias("reads"))


def curriculum_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                   weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Plan how often and when training reads each document; one row per document.

    A source's documents form a stream in a random but repeatable order, read
    again from the start until its target is met; the last document is cut
    there. The source's weight changes linearly over training time [0, 1]. Its
    integral is the cumulative demand for the source's words, and the inverse of
    that integral turns a document's place in the stream into a position.

    Columns: the id, ``size`` in words, ``source_size``, ``target`` of its
    source, ``taken`` (words read, repeats counted) and ``reads``, an array of
    (position, words). Rows are range-sorted by first position, unread ones
    last. Null texts have no words; null is a source of its own. Repeated rows
    each take their own place. An empty table gives no rows.
    """
    taken = F.aggregate("reads", F.lit(0).cast("long"), lambda total, read: total + read["words"])
    return _planned(docs, [id_col], id_col, source_col, text_col, weights, slopes, max_passes) \
        .select("kept.*", "size", "source_size", "target", taken.alias("taken"), "reads") \
        .orderBy(F.asc_nulls_last(F.get("reads", F.lit(0))["position"]), F.xxhash64(id_col))  # the hash spreads unread rows


def training_order(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                   weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """The rows of ``docs``, all columns kept, as often and in the order as the curriculum reads them.

    Texts stay whole. The last one read of a source may so exceed the source's
    target, by less than its own length.
    """
    planned = _planned(docs, docs.columns, id_col, source_col, text_col, weights, slopes, max_passes)
    reads = planned.select("kept", F.explode("reads.position").alias("position"))
    return reads.orderBy("position").select(*[F.col("kept")[c].alias(c) for c in docs.columns])
