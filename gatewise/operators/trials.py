"""Tuning records: trial consolidation, study summaries, parameter effects and
early-stopping replay.

Studies hold tens of trials and trials tens of epochs, so windows partitioned
by study or by trial stay small however many studies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARAMS = ["hidden_size", "num_layers", "dropout", "learning_rate", "batch_size", "num_epochs", "optimizer"]
METRICS = ["val_accuracy", "val_precision", "val_recall", "val_f1", "val_loss"]
TRIAL_KEY = ["study_name", "trial_number"]


def unique_trials(trials: DataFrame) -> DataFrame:
    """One record per (study, trial); repeated records are identical copies."""
    return trials.dropDuplicates(TRIAL_KEY)


def failed(col_state: str = "state") -> F.Column:
    """A trial failed if marked FAIL, or if it reports 0.0 without metrics."""
    return (F.col(col_state) == "FAIL") | ((F.col("value") == 0.0) & F.col("metrics").isNull())


def consolidate(trials: DataFrame) -> DataFrame:
    """One flat row per study and trial with parameters, final metrics and duration."""
    t = unique_trials(trials)
    losses = F.col("metrics.train_losses")
    return t.select(
        *TRIAL_KEY, "state", "value", *[F.col(f"params.{p}").alias(p) for p in PARAMS],
        *[F.col(f"metrics.{m}").alias(m) for m in METRICS],
        F.col("metrics.epochs_trained").alias("epochs_trained"),
        F.when(F.col("metrics").isNotNull(), F.size(losses)).cast("int").alias("n_losses"),
        F.when(F.col("metrics").isNotNull(), F.try_element_at(losses, F.lit(-1))).alias("final_train_loss"),
        (F.unix_micros("finished_at") - F.unix_micros("started_at")).cast("double").alias("_us"),
        failed().alias("failed"),
    ).withColumn("duration_s", F.col("_us") / 1e6).drop("_us").select(
        *TRIAL_KEY, "state", "value", *PARAMS, *METRICS, "epochs_trained", "n_losses", "final_train_loss",
        "duration_s", "failed")


def rank_trials(trials: DataFrame) -> DataFrame:
    """Running best value per study by trial number, and the study's best trial
    (highest value, lowest trial number on ties; NULL values skipped)."""
    t = unique_trials(trials).select(*TRIAL_KEY, "value")
    running = Window.partitionBy("study_name").orderBy("trial_number") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    study = Window.partitionBy("study_name")
    best_trial = F.max_by(F.when(F.col("value").isNotNull(), F.col("trial_number")),
                          F.when(F.col("value").isNotNull(), F.struct(F.col("value"), -F.col("trial_number")))).over(study)
    return t.select(*TRIAL_KEY, "value", F.max("value").over(running).alias("best_so_far"),
                    F.coalesce(F.col("trial_number") == best_trial, F.lit(False)).alias("is_best"))


def study_summary(trials: DataFrame) -> DataFrame:
    """One row per study: counts, failures, best trial with value and key parameters, time span."""
    t = unique_trials(trials)
    best = F.max_by(F.struct("trial_number", "value", "params"),
                    F.when(F.col("value").isNotNull(), F.struct(F.col("value"), -F.col("trial_number"))))
    agg = t.groupBy("study_name").agg(
        F.count(F.lit(1)).alias("n_trials"), F.count_if(F.col("state") == "COMPLETE").alias("n_complete"),
        F.count_if(failed()).alias("n_failed"), best.alias("_best"),
        F.min("started_at").alias("first_started_at"), F.max("finished_at").alias("last_finished_at"))
    has_best = F.col("_best.value").isNotNull()
    return agg.select(
        "study_name", "n_trials", "n_complete", "n_failed",
        F.when(has_best, F.col("_best.trial_number")).alias("best_trial_number"),
        F.when(has_best, F.col("_best.value")).alias("best_value"),
        *[F.when(has_best, F.col(f"_best.params.{p}")).alias(p)
          for p in ("hidden_size", "num_layers", "optimizer", "learning_rate")],
        "first_started_at", "last_finished_at")


def parameter_levels(trials: DataFrame) -> DataFrame:
    """(param, level, value) for trials with a value; continuous parameters are bucketed."""
    t = unique_trials(trials).filter(F.col("value").isNotNull())

    def p(name: str) -> F.Column:
        return F.col(f"params.{name}")

    dropout = F.format_number(F.floor(p("dropout") * 10) / 10, 1)
    lr = F.concat(F.lit("1e"), F.floor(F.log10(p("learning_rate"))).cast("long").cast("string"))
    levels = [("hidden_size", p("hidden_size").cast("string")), ("num_layers", p("num_layers").cast("string")),
              ("dropout", dropout), ("learning_rate", lr), ("batch_size", p("batch_size").cast("string")),
              ("num_epochs", p("num_epochs").cast("string")), ("optimizer", p("optimizer"))]
    return t.select("value", F.inline(F.array(*[F.struct(F.lit(n).alias("param"), e.alias("level"))
                                                for n, e in levels])))


def parameter_effects(trials: DataFrame) -> DataFrame:
    """(param, level, n, mean, best, importance): importance is the share of the
    trial-value variance explained by the parameter's levels."""
    long = parameter_levels(trials)
    per_level = long.groupBy("param", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                                   F.max("value").alias("best"))
    valued = unique_trials(trials).filter(F.col("value").isNotNull()).select("value")
    # Two scalars (overall mean, total sum of squares) reach the driver.
    m = valued.agg(F.avg("value")).first()[0]
    ss = valued.agg(F.sum((F.col("value") - F.lit(m)) ** 2)).first()[0] if m is not None else None
    between = per_level.withColumn("_b", F.col("n") * (F.col("mean") - F.lit(m)) ** 2) \
        .withColumn("ss", F.lit(ss).cast("double"))
    w = Window.partitionBy("param")
    return between.select("param", "level", "n", "mean", "best",
                          F.when(F.col("ss") > 0, F.sum("_b").over(w) / F.col("ss")).alias("importance"))


def trial_loss_curves(trials: DataFrame) -> DataFrame:
    """One row per recorded training loss: (study, trial, epoch, train_loss)."""
    t = unique_trials(trials).filter(F.col("metrics").isNotNull())
    return t.select(*TRIAL_KEY, F.posexplode("metrics.train_losses").alias("epoch", "train_loss")) \
        .withColumn("epoch", F.col("epoch").cast("int"))


def reconcile(trials: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each completed trial record with its logged epoch history."""
    t = unique_trials(trials).filter(F.col("metrics").isNotNull()).select(
        *TRIAL_KEY, F.col("metrics.epochs_trained").alias("epochs_trained"), "value")
    h = history.groupBy(*TRIAL_KEY).agg(
        F.count_distinct("epoch").alias("logged_epochs"), F.count(F.lit(1)).alias("_rows"),
        F.max("val_accuracy").alias("max_val_accuracy"))
    j = t.join(h, TRIAL_KEY, "left")
    logged = F.coalesce(F.col("logged_epochs"), F.lit(0)).cast("long")
    return j.select(*TRIAL_KEY, "epochs_trained", logged.alias("logged_epochs"),
                    (F.col("epochs_trained") - logged).cast("long").alias("missing_epochs"),
                    (F.coalesce(F.col("_rows"), F.lit(0)) - logged).cast("long").alias("repeated_rows"),
                    "max_val_accuracy", "value",
                    F.coalesce(F.col("value") == F.col("max_val_accuracy"), F.lit(False)).alias("value_matches"))


def early_stopping_trace(history: DataFrame, patience: int = 10) -> DataFrame:
    """Replay early stopping on validation accuracy per trial.

    improved: strictly above the best of earlier epochs (starting at 0.0);
    stale: epochs since the last improvement; stop: stale >= patience.
    """
    h = history.dropDuplicates([*TRIAL_KEY, "epoch"]).select(*TRIAL_KEY, "epoch", "val_accuracy")
    order = Window.partitionBy(*TRIAL_KEY).orderBy("epoch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_best = F.coalesce(F.max("val_accuracy").over(before), F.lit(0.0))
    staged = h.withColumn("_idx", F.row_number().over(order)) \
        .withColumn("improved", F.col("val_accuracy") > F.greatest(prev_best, F.lit(0.0))) \
        .withColumn("best_so_far", F.greatest(F.max("val_accuracy").over(upto), F.lit(0.0)))
    last = F.coalesce(F.max(F.when(F.col("improved"), F.col("_idx"))).over(upto), F.lit(0))
    return staged.withColumn("stale", (F.col("_idx") - last).cast("int")) \
        .withColumn("stop", F.col("stale") >= patience) \
        .select(*TRIAL_KEY, "epoch", "val_accuracy", "best_so_far", "improved", "stale", "stop")
