"""The gated fraud network: bundle checks and batch scoring.

The network maps 12 scaled features to two logits: a ReLU input projection,
L single-step GRU layers starting from a zero state (so the recurrent weights
drop out and only the recurrent biases act), then fc1, norm, ReLU, fc2, norm,
ReLU and fc3. Norm is layer norm, batch norm with running statistics, or none,
as the tensor names show.

Scoring runs in ``mapInArrow``: weights travel once per executor as a
broadcast value, rows stay on the executors and are scored as NumPy batches.
No shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewise.functions.ordering import running_totals, value_bucket
from gatewise.session import stored
from gatewise.sources.bundles import ModelBundle

EPS = 1e-5

SCORE_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("logit0", T.DoubleType()), T.StructField("logit1", T.DoubleType()),
    T.StructField("prob0", T.DoubleType()), T.StructField("prob1", T.DoubleType()),
    T.StructField("y_pred", T.IntegerType()),
])


def norm_type(names: Sequence[str]) -> str:
    if "ln1.weight" in names:
        return "layer"
    if "bn1.weight" in names:
        return "batch"
    return "none"


def num_layers(names: Sequence[str]) -> int:
    return sum(1 for n in names if n.startswith("gru.weight_ih_l"))


class ShapeError(ValueError):
    """A bundle's tensors do not fit its feature list."""


def check_shapes(bundle: ModelBundle) -> None:
    """Raise :class:`ShapeError` unless the inputs fit the bundle's features and there are two outputs."""
    w = bundle.tensors.get("input_projection.weight")
    if w is None:
        raise ShapeError(f"{bundle.model_id}: no input_projection.weight tensor")
    if w.shape[1] != len(bundle.feature_names):
        raise ShapeError(f"{bundle.model_id}: input width {w.shape[1]} != {len(bundle.feature_names)} features")
    out = bundle.tensors.get("fc3.weight")
    if out is not None and out.shape[0] != 2:
        raise ShapeError(f"{bundle.model_id}: {out.shape[0]} outputs; scoring needs one for each of two classes")
    for name, t in bundle.tensors.items():
        if not np.all(np.isfinite(t)):
            raise ShapeError(f"{bundle.model_id}: tensor {name} holds non-finite values")


def _norm(a: np.ndarray, t: dict[str, np.ndarray], kind: str, k: int) -> np.ndarray:
    if kind == "layer":
        mu = a.mean(axis=1, keepdims=True)
        var = a.var(axis=1, keepdims=True)
        return (a - mu) / np.sqrt(var + EPS) * t[f"ln{k}.weight"] + t[f"ln{k}.bias"]
    if kind == "batch":
        return ((a - t[f"bn{k}.running_mean"]) / np.sqrt(t[f"bn{k}.running_var"] + EPS)
                * t[f"bn{k}.weight"] + t[f"bn{k}.bias"])
    return a


def _sigmoid(v: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * v))


_ROWS = 256  # scored at a time, so that what the layers hand on stays in the processor's cache


def forward(x: np.ndarray, tensors: dict[str, np.ndarray]) -> np.ndarray:
    """Logits (n, C) for float inputs (n, d); computed in float64."""
    t = {k: v.astype(np.float64) for k, v in tensors.items()}
    return np.concatenate([_logits(x[start:start + _ROWS], t) for start in range(0, max(len(x), 1), _ROWS)])


def _logits(x: np.ndarray, t: dict[str, np.ndarray]) -> np.ndarray:
    kind = norm_type(list(t))
    h = np.maximum(x @ t["input_projection.weight"].T + t["input_projection.bias"], 0.0)
    for k in range(num_layers(list(t))):
        hidden = t[f"gru.weight_hh_l{k}"].shape[1]
        gi = h @ t[f"gru.weight_ih_l{k}"].T + t[f"gru.bias_ih_l{k}"]
        gh = t[f"gru.bias_hh_l{k}"]
        r = _sigmoid(gi[:, :hidden] + gh[:hidden])
        z = _sigmoid(gi[:, hidden:2 * hidden] + gh[hidden:2 * hidden])
        n = np.tanh(gi[:, 2 * hidden:] + r * gh[2 * hidden:])
        h = (1.0 - z) * n
    a = np.maximum(_norm(h @ t["fc1.weight"].T + t["fc1.bias"], t, kind, 1), 0.0)
    a = np.maximum(_norm(a @ t["fc2.weight"].T + t["fc2.bias"], t, kind, 2), 0.0)
    return a @ t["fc3.weight"].T + t["fc3.bias"]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def scaled_inputs(batch: pa.RecordBatch, bundle_scaler: Sequence[tuple[str, float | None, float | None]]) -> np.ndarray:
    """Min-max scaled features in the bundle's order, as float32 widened to float64; NaN marks missing."""
    cols = []
    for name, lo, hi in bundle_scaler:
        v = batch.column(name).to_numpy(zero_copy_only=False).astype(np.float64)
        if lo is None or hi is None:
            cols.append(np.full(v.shape, np.nan))
        elif hi == lo:
            cols.append(np.where(np.isnan(v), np.nan, 0.0))
        else:
            cols.append((v - lo) / (hi - lo))
    return np.column_stack(cols).astype(np.float32).astype(np.float64)


def score_arrays(model_id: str, ids: np.ndarray, x: np.ndarray, tensors: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Score one batch; rows with any missing feature get NULL outputs."""
    ok = ~np.isnan(x).any(axis=1)
    logits = np.full((len(ids), 2), np.nan)
    if ok.any():
        logits[ok] = forward(x[ok], tensors)[:, :2]
    probs = np.full_like(logits, np.nan)
    if ok.any():
        probs[ok] = softmax(logits[ok])
    pred = (probs[:, 1] > probs[:, 0]).astype(np.int32)
    mask = ~ok
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(ids), model_id), pa.string()), pa.array(ids, pa.int64()),
        pa.array(logits[:, 0], pa.float64(), mask=mask), pa.array(logits[:, 1], pa.float64(), mask=mask),
        pa.array(probs[:, 0], pa.float64(), mask=mask), pa.array(probs[:, 1], pa.float64(), mask=mask),
        pa.array(pred, pa.int32(), mask=mask)], schema=pa.schema([
            ("model_id", pa.string()), ("id", pa.int64()), ("logit0", pa.float64()), ("logit1", pa.float64()),
            ("prob0", pa.float64()), ("prob1", pa.float64()), ("y_pred", pa.int32())]))


def score(df: DataFrame, bundles: Sequence[ModelBundle], key: str = "id", scale: bool = True,
          extra: Sequence[str] = ()) -> DataFrame:
    """Score every row of ``df`` with every bundle: (model_id, id, logits, probs, y_pred, extra...).

    ``df`` needs ``key`` and the bundles' feature columns (raw values when
    ``scale``, model-ready values otherwise). Shapes are checked on the driver
    before any task starts.
    """
    for b in bundles:
        check_shapes(b)
    spark = df.sparkSession
    payload = spark.sparkContext.broadcast([
        (b.model_id, b.scaler_for(b.feature_names) if scale else [(f, 0.0, 1.0) for f in b.feature_names],
         b.tensors) for b in bundles])
    features = sorted({f for b in bundles for f in b.feature_names})
    extra = list(extra)
    schema = T.StructType(SCORE_SCHEMA.fields + [df.select(*extra).schema[c] for c in extra])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = payload.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for model_id, scaler, tensors in models:
                out = score_arrays(model_id, ids, scaled_inputs(batch, scaler), tensors)
                if extra:
                    out = pa.RecordBatch.from_arrays(out.columns + [batch.column(c) for c in extra],
                                                     names=out.schema.names + extra)
                yield out

    staged = df.select(F.col(key).cast("long").alias("id"), *[F.col(f).cast("double").alias(f) for f in features],
                       *[F.col(c) for c in extra])
    return staged.mapInArrow(run, schema)


def bundle_report(bundles: DataFrame, weights: DataFrame) -> DataFrame:
    """Per bundle: norm kind, widths, layer and class counts, and consistency flags."""
    w = weights.dropDuplicates(["model_id", "name"])
    size = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, v: acc * v.cast("long"))
    per_model = w.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_tensors"), F.sum(F.size("values")).cast("long").alias("n_values"),
        F.max(F.when(F.col("name") == "input_projection.weight", F.col("shape"))).alias("_ip"),
        F.max(F.when(F.col("name") == "fc3.weight", F.col("shape"))).alias("_fc3"),
        F.count_if(F.col("name").startswith("gru.weight_ih_l")).cast("int").alias("num_layers"),
        F.max(F.col("name") == "ln1.weight").alias("_ln"), F.max(F.col("name") == "bn1.weight").alias("_bn"),
        F.min(F.size("values") == size).alias("shapes_ok"))
    joined = bundles.select("model_id", "feature_names", "input_size").join(per_model, "model_id", "left")
    kind = F.when(F.col("_ln"), "layer").when(F.col("_bn"), "batch").otherwise("none")
    return joined.select(
        "model_id", kind.alias("norm_type"), F.get("_ip", 0).alias("hidden_size"), F.get("_ip", 1).alias("input_width"),
        F.coalesce("num_layers", F.lit(0)).alias("num_layers"), F.get("_fc3", 0).alias("num_classes"),
        F.coalesce("n_tensors", F.lit(0)).alias("n_tensors"), F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.size("feature_names").alias("n_features"),
        F.coalesce(F.get("_ip", 1) == F.size("feature_names"), F.lit(False)).alias("width_ok"),
        F.coalesce(F.col("input_size") == F.get("_ip", 1), F.lit(False)).alias("stored_size_ok"),
        F.coalesce("shapes_ok", F.lit(False)).alias("shapes_ok"))


def row_loss(y: str) -> F.Column:
    """Negative log-likelihood of the label ``y`` under the columns logit0 and logit1."""
    mx = F.greatest("logit0", "logit1")
    lse = mx + F.log(F.exp(F.col("logit0") - mx) + F.exp(F.col("logit1") - mx))
    return lse - F.when(F.col(y) == 1, F.col("logit1")).otherwise(F.col("logit0"))


def batch_loss(scored: DataFrame, by: Sequence[str], y: str = "y", key: str = "id", batch: int = 64) -> DataFrame:
    """(by..., n, n_batches, loss): the plain mean of class-weighted losses over batches in ascending ``key`` order.

    Class weights are balanced over all rows of a group, not per batch; a short
    last batch counts like any other. Rows without logits are left out.
    """
    by = list(by)
    rows = stored(scored.filter(F.col("logit0").isNotNull() & F.col("logit1").isNotNull())
                  .select(*by, key, F.col(y).alias("_y"), row_loss(y).alias("_nll"), F.lit(1).cast("long").alias("_one")),
                  "row-losses")
    lowest = rows.agg(F.min(key)).first()[0] or 0
    # Distances from the lowest key spread over many buckets, so no task orders a whole group.
    placed = running_totals(rows.withColumn("_bucket", value_bucket(F.col(key).cast("double") - float(lowest))),
                            by, "_bucket", [key], ["_one"], prefix="_at")
    weights = rows.groupBy(*by, "_y").agg((1 / F.count(F.lit(1))).alias("_weight"))  # up to a factor that cancels out
    batches = placed.join(weights, [*by, "_y"]).groupBy(*by, F.floor((F.col("_at_one") - 1) / batch).alias("_batch")).agg(
        F.count(F.lit(1)).alias("_n"), (F.sum(F.col("_weight") * F.col("_nll")) / F.sum("_weight")).alias("_loss"))
    return batches.groupBy(*by).agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_batches"), F.avg("_loss").alias("loss"))


def cross_entropy(scored: DataFrame, by: Sequence[str], y: str = "y") -> DataFrame:
    """(by..., n, loss_weighted, loss_mean) with balanced class weights n / (C n_c).

    Per row nll = log(sum exp(logits)) - logit_y. With balanced weights the
    weighted loss equals the mean over classes of each class's mean nll.
    """
    by, nll = list(by), row_loss(y)
    per_class = scored.filter(F.col("logit0").isNotNull() & F.col("logit1").isNotNull()) \
        .groupBy(*by, y).agg(F.count(F.lit(1)).alias("n_c"), F.sum(nll).alias("s_c"))
    return per_class.groupBy(*by).agg(
        F.sum("n_c").alias("n"), F.avg(F.col("s_c") / F.col("n_c")).alias("loss_weighted"),
        (F.sum("s_c") / F.sum("n_c")).alias("loss_mean"))
