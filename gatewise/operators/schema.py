"""Schema-level operators: feature lists, column selection by type, alignment
to a model's feature order and assembly of feature vectors.

Everything here reads ``df.schema`` only and launches no Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewise.functions.columns import type_class

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSchema:
    features: tuple[str, ...]
    label: str


def feature_schema(df: DataFrame, label: str = "Class") -> FeatureSchema:
    """Ordered feature names and the label; the last column is the label when ``label`` is absent."""
    cols = df.columns
    chosen = label if label in cols else cols[-1]
    return FeatureSchema(tuple(c for c in cols if c != chosen), chosen)


def schema_table(df: DataFrame, label: str = "Class") -> DataFrame:
    """(position, column, role) of a feature schema."""
    fs = feature_schema(df, label)
    rows = [(i, c, "feature") for i, c in enumerate(fs.features)] + [(len(fs.features), fs.label, "label")]
    return df.sparkSession.createDataFrame(rows, "position int, column string, role string")


def select_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns in list order; absent ones are reported and skipped."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        log.warning("skipping absent columns: %s", missing)
    return df.select(*[c for c in columns if c in df.columns])


def select_by_type(df: DataFrame, kind: str, limit: int | None = None) -> DataFrame:
    """Columns of one type class (numeric, categorical or datetime), optionally only the first ``limit``."""
    cols = [f.name for f in df.schema.fields if type_class(f.dataType) == kind]
    return df.select(*(cols[:limit] if limit is not None else cols))


class AlignmentError(ValueError):
    """Input columns cannot be aligned to a model."""


def align_features(df: DataFrame, features: Sequence[str], label: str | None = None,
                   require_label: bool = False, width: int | None = None) -> tuple[DataFrame, list[str], list[str]]:
    """Reorder to the model's feature order: (aligned frame, missing names, extra names).

    Missing features, a required but missing label, or a feature count that
    differs from the network's input ``width`` raise :class:`AlignmentError`.
    """
    missing = [f for f in features if f not in df.columns]
    extra = [c for c in df.columns if c not in features and c != label]
    if missing:
        raise AlignmentError(f"missing features: {missing}")
    if require_label and label not in df.columns:
        raise AlignmentError(f"missing label column {label!r}")
    if width is not None and width != len(features):
        raise AlignmentError(f"model expects {width} inputs, schema has {len(features)} features")
    keep = [*features] + ([label] if label is not None and label in df.columns else [])
    return df.select(*keep), missing, extra


def assemble(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., features array<float>, label int): the model's input vector and integer label."""
    return df.select(*keep, F.array(*[F.col(c).cast("float") for c in features]).alias("features"),
                     F.col(label).cast("int").alias(label))
