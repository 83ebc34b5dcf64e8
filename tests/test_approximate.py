"""Approximate jobs stay within their stated tolerances of the exact answers on the stored tables."""

import math
import os
from pathlib import Path

import numpy as np
import pytest

from gatewise import MODEL_FEATURES
from gatewise.plans import analysis, monitoring, profiling
from gatewise.sources.tables import current_transactions, read_table


@pytest.fixture(scope="module")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def test_distinct_counts_within_tolerance(spark, medium_dir):
    exact = {r["column"]: r["n_unique"] for r in profiling.distinct_counts(spark, medium_dir).collect()}
    approx = {r["column"]: r["n_unique_approx"] for r in profiling.approx_distinct_counts(spark, medium_dir).collect()}
    for col, n in exact.items():
        limit = 0.02 if n < 1000 else 0.05
        assert abs(approx[col] - n) <= limit * max(n, 1), col


def test_quantiles_within_rank_tolerance(spark, medium_dir):
    cur = current_transactions(read_table(spark, medium_dir, "card_txns"), MODEL_FEATURES).toPandas()
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    for r in analysis.approx_feature_quantiles(spark, medium_dir).collect():
        values = np.sort(cur[r["column"]].dropna().to_numpy())
        n = len(values)
        assert r["n"] == n
        for name, q in probs.items():
            ranks = np.nonzero(values == r[name])[0] + 1
            target = math.ceil(q * n)
            assert ranks.size and np.min(np.abs(ranks - target)) <= 0.001 * n + 1e-9, (r["column"], name)


def test_auc_within_tolerance(spark, medium_dir):
    exact = {r["model_id"]: r["roc_auc"] for r in monitoring.roc_auc(spark, medium_dir).collect()}
    for r in monitoring.approx_roc_auc(spark, medium_dir).collect():
        e = exact[r["model_id"]]
        assert abs(r["roc_auc_approx"] - e) <= max(0.005, 0.01 * e)
