"""Cleaning raw deliveries: validation, keyed merges and label-change history."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.sources.tables import latest_scores

V_COLUMNS = [f"V{i}" for i in range(1, 29)]
# Event times must fall inside the 14 days the data covers, in seconds.
TIME_LIMIT_SECONDS = 14 * 24 * 3600


def broken_rules() -> dict[str, Column]:
    """The rules a raw transaction must keep, each as a column that is true where it is broken."""
    time = F.col("Time")
    return {"bad_time": time.isNull() | F.isnan(time) | (time < 0) | (time >= TIME_LIMIT_SECONDS),
            "bad_class": F.col("Class").isNotNull() & ~F.col("Class").isin(0, 1),
            "no_values": F.coalesce(*[F.col(c) for c in V_COLUMNS]).isNull()}


def validate(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid rows, quarantined rows that tell which rules they break)."""
    rules = broken_rules()
    broken = reduce(or_, rules.values())
    return txns.filter(~broken), txns.filter(broken).withColumns(rules)


# What a clean table keeps beside the transaction columns, so that later deliveries can be merged.
HISTORY = ["versions", "class_changed", "lowest_class", "highest_class", "deliveries"]


def merge_versions(valid: DataFrame, delivery: str = "first") -> DataFrame:
    """One row per id: the latest valid version and its ``HISTORY``.

    ``versions`` counts all valid rows, the lowest and highest label seen tell
    whether it ever changed, and ``deliveries`` names the deliveries that held
    the id. Everything combines before the shuffle, without sorting.
    """
    columns = [c for c in valid.columns if c not in ("id", "ingested_at")]
    merged = valid.groupBy("id").agg(
        F.max("ingested_at").alias("ingested_at"), *[F.max_by(c, "ingested_at").alias(c) for c in columns],
        F.count(F.lit(1)).alias("versions"), F.min("Class").alias("lowest_class"), F.max("Class").alias("highest_class"))
    changed = F.coalesce(F.col("lowest_class") != F.col("highest_class"), F.lit(False))
    return merged.withColumns({"class_changed": changed, "deliveries": F.array(F.lit(delivery))}) \
        .select(*valid.columns, *HISTORY)


def upsert_transactions(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean current-transaction table and the quarantine of invalid rows."""
    valid, quarantine = validate(txns)
    return merge_versions(valid), quarantine


def upsert(clean: DataFrame, rows: DataFrame, delivery: str) -> tuple[DataFrame, DataFrame]:
    """Merge a later delivery of raw rows into a clean table; also returns the delivery's invalid rows.

    The latest ``ingested_at`` wins, counts add up and labels seen earlier
    still count. Ids that have already taken this ``delivery`` stay as they are,
    so a merge can be repeated after a stop without counting anything twice.
    """
    valid, quarantine = validate(rows)
    fresh = merge_versions(valid, delivery)
    both = clean.alias("old").join(fresh.alias("new"), F.col("old.id") == F.col("new.id"), "full")
    old, new = (lambda c: F.col(f"old.{c}")), (lambda c: F.col(f"new.{c}"))
    adds = new("id").isNotNull() & ~F.coalesce(F.array_contains(old("deliveries"), delivery), F.lit(False))
    newer = adds & (old("id").isNull() | (new("ingested_at") > old("ingested_at")))
    lowest = F.when(adds, F.least(old("lowest_class"), new("lowest_class"))).otherwise(old("lowest_class"))
    highest = F.when(adds, F.greatest(old("highest_class"), new("highest_class"))).otherwise(old("highest_class"))
    none = F.array().cast("array<string>")
    merged = both.select(
        *[F.when(newer, new(c)).otherwise(old(c)).alias(c) for c in rows.columns],
        (F.coalesce(old("versions"), F.lit(0)) + F.when(adds, new("versions")).otherwise(0)).alias("versions"),
        F.coalesce(lowest != highest, F.lit(False)).alias("class_changed"),
        lowest.alias("lowest_class"), highest.alias("highest_class"),
        F.concat(F.coalesce(old("deliveries"), none), F.when(adds, new("deliveries")).otherwise(none)).alias("deliveries"))
    return merged, quarantine


def label_corrections(txns: DataFrame) -> DataFrame:
    """Ids whose current label differs from their first delivered label (NULL is a value)."""
    agg = txns.groupBy("id").agg(
        F.min_by(F.struct("Class", "ingested_at"), F.col("ingested_at")).alias("_first"),
        F.max_by(F.struct("Class", "ingested_at"), F.col("ingested_at")).alias("_cur"),
        F.count(F.lit(1)).alias("versions"))
    return agg.filter(~F.col("_first.Class").eqNullSafe(F.col("_cur.Class"))).select(
        "id", F.col("_first.Class").alias("first_class"), F.col("_cur.Class").alias("current_class"),
        F.col("_first.ingested_at").alias("first_ingested_at"), F.col("_cur.ingested_at").alias("current_ingested_at"),
        "versions")


def merge_scores(score_log: DataFrame, txns: DataFrame | None = None, delivery: str = "first") -> DataFrame:
    """One row per (model_id, txn_id): latest attempt, attempt count, whether the transaction exists, and ``deliveries``.

    Without ``txns`` it stays open (null) whether a transaction exists.
    """
    last = latest_scores(score_log)
    if txns is None:
        last = last.withColumn("known_txn", F.lit(None).cast("boolean"))
    else:
        ids = txns.select("id").distinct()
        last = last.join(ids, last["txn_id"] == ids["id"], "left").withColumn("known_txn", F.col("id").isNotNull())
    return last.select("model_id", "txn_id", "scored_at", "probs", F.get("probs", 1).alias("prob1"), "attempts",
                       "known_txn", F.array(F.lit(delivery)).alias("deliveries"))


def merge_later_scores(clean: DataFrame, score_log: DataFrame, txns: DataFrame | None, delivery: str) -> DataFrame:
    """Merge a later delivery of the score log into a clean score table.

    The latest ``scored_at`` wins and attempts add up. Pairs without new rows,
    and pairs that have already taken this ``delivery``, stay as they are.
    """
    fresh = merge_scores(score_log, txns, delivery)
    both = clean.alias("old").join(fresh.alias("new"), ["model_id", "txn_id"], "full")
    old, new = (lambda c: F.col(f"old.{c}")), (lambda c: F.col(f"new.{c}"))
    adds = new("attempts").isNotNull() & ~F.coalesce(F.array_contains(old("deliveries"), delivery), F.lit(False))
    newer = adds & (old("scored_at").isNull() | (new("scored_at") > old("scored_at")))
    none = F.array().cast("array<string>")
    return both.select(
        "model_id", "txn_id", *[F.when(newer, new(c)).otherwise(old(c)).alias(c) for c in ("scored_at", "probs", "prob1")],
        (F.coalesce(old("attempts"), F.lit(0)) + F.when(adds, new("attempts")).otherwise(0)).alias("attempts"),
        F.when(adds, new("known_txn")).otherwise(old("known_txn")).alias("known_txn"),
        F.concat(F.coalesce(old("deliveries"), none), F.when(adds, new("deliveries")).otherwise(none)).alias("deliveries"))


def merge_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a merge changed in a clean score table, per model.

    (model_id, n_pairs, n_updated, n_recovered, n_failed): pairs in the table,
    pairs whose row was replaced, pairs that got their first probabilities and
    pairs that have none yet.
    """
    old = before.select("model_id", "txn_id", F.col("scored_at").alias("_at"), F.col("probs").isNull().alias("_failed"))
    failed = F.col("probs").isNull()
    return after.join(old, ["model_id", "txn_id"], "left").groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("scored_at") > F.col("_at")).alias("n_updated"),
        F.count_if(F.col("_failed") & ~failed).alias("n_recovered"), F.count_if(failed).alias("n_failed"))


def unreconciled_scores(score_log: DataFrame, txns: DataFrame, full_model: str) -> DataFrame:
    """Scores and transactions that don't match: (model_id, txn_id, issue, scored_at).

    ``unknown_transaction``: a score whose transaction doesn't exist; ``failed``:
    the latest attempt gave no probabilities; ``unscored``: a transaction without
    a score from ``full_model``, the model that should score all of them.
    """
    ids = txns.select(F.col("id").alias("txn_id")).distinct()
    last = latest_scores(score_log).select("model_id", "txn_id", "scored_at", F.col("probs").isNull().alias("_failed"))
    known = ids.withColumn("_known", F.lit(True))
    issue = F.when(F.col("_known").isNull(), F.lit("unknown_transaction")).when(F.col("_failed"), F.lit("failed"))
    scored = last.join(known, "txn_id", "left").withColumn("issue", issue).filter(F.col("issue").isNotNull())
    unscored = ids.join(score_log.filter(F.col("model_id") == full_model), "txn_id", "left_anti")
    return scored.select("model_id", "txn_id", "issue", "scored_at").unionByName(unscored.select(
        F.lit(full_model).alias("model_id"), "txn_id", F.lit("unscored").alias("issue"),
        F.lit(None).cast(score_log.schema["scored_at"].dataType).alias("scored_at")))
