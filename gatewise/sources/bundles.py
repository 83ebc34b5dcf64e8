"""Saved model bundles: metadata, min-max scaler and network tensors.

A bundle is small (a few thousand weights), so it is read once on the driver
and shipped to executors as a broadcast value; the rows to score never leave
the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise.sources.tables import read_table


@dataclass
class ModelBundle:
    model_id: str
    feature_names: list[str]
    label_col: str
    input_size: int
    num_classes: int
    scaler: list[tuple[str, float, float]]
    params: dict
    study_name: str = ""
    best_trial_number: int | None = None
    best_val_accuracy: float | None = None
    tensors: dict[str, np.ndarray] = field(default_factory=dict)

    def scaler_for(self, features: list[str]) -> list[tuple[str, float | None, float | None]]:
        stored = {f: (lo, hi) for f, lo, hi in self.scaler}
        return [(f, *stored.get(f, (None, None))) for f in features]


def tensors_from_rows(rows) -> dict[str, np.ndarray]:
    """name -> array of the stored row-major shape ([] is a scalar)."""
    out = {}
    for r in rows:
        shape = tuple(r["shape"] or ())
        out[r["name"]] = np.asarray(r["values"], dtype=np.float32).reshape(shape)
    return out


def load_bundles(spark: SparkSession, base_dir: str, model_ids: list[str] | None = None,
                 with_tensors: bool = True) -> dict[str, ModelBundle]:
    """Read bundles (and their tensors) keyed by model id."""
    bundles = read_table(spark, base_dir, "model_bundles")
    weights = read_table(spark, base_dir, "model_weights") if with_tensors else None
    return bundles_from_tables(bundles, weights, model_ids)


def bundles_from_tables(bundles: DataFrame, weights: DataFrame | None,
                        model_ids: list[str] | None = None) -> dict[str, ModelBundle]:
    if model_ids is not None:
        bundles = bundles.filter(F.col("model_id").isin(model_ids))
    out: dict[str, ModelBundle] = {}
    for r in bundles.collect():
        out[r["model_id"]] = ModelBundle(
            model_id=r["model_id"], feature_names=list(r["feature_names"]), label_col=r["label_col"],
            input_size=r["input_size"], num_classes=r["num_classes"],
            scaler=[(s["feature"], s["min"], s["max"]) for s in (r["scaler"] or [])],
            params=r["params"].asDict() if r["params"] is not None else {}, study_name=r["study_name"],
            best_trial_number=r["best_trial_number"], best_val_accuracy=r["best_val_accuracy"])
    if weights is not None and out:
        rows = weights.filter(F.col("model_id").isin(list(out))).dropDuplicates(["model_id", "name"]).collect()
        for mid in out:
            out[mid].tensors = tensors_from_rows([r for r in rows if r["model_id"] == mid])
    return out
