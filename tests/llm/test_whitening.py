import math

import numpy as np

from gatewise.llm import queries, whitening

SCHEMA = "vec_id string, embedding array<float>, id int, n string"


def brute(vectors):
    """Whole-number vectors, their covariance and its eigenvalues, from all rows at once."""
    x = np.floor(np.array(vectors, dtype=np.float64) * 1024).astype(np.int64) + 100_000
    centred = x - x.sum(axis=0) / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, centred, values[::-1], directions[:, ::-1]


def check(rows, vectors, components):
    x, centred, values, directions = brute(vectors)
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(rows) == len(x)
    for i, r in enumerate(sorted(rows, key=lambda r: int(r.id))):
        want = centred[i] @ directions[:, :components] / np.sqrt(values[:components])
        assert r.n == len(x) and r.deviation == deviation[i] and r.identity_error < 1e-10
        assert np.allclose(np.abs(r.whitened), np.abs(want), atol=1e-8)
        assert np.allclose(r.explained, values[:components] / values.sum(), rtol=1e-10)


def test_components_reach_double_precision_even_when_close_together():
    rng = np.random.default_rng(1)
    for dimensions, spread in ((1, 0), (5, 1), (64, 1e-6), (300, 0.02)):
        turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        values = np.sort(1 + spread * rng.random(dimensions))[::-1] * 1e4
        matrix = turn * values @ turn.T
        got, vectors = whitening.leading_components(lambda x: matrix @ x, dimensions, 8)
        assert np.allclose(got, values[:8], rtol=1e-13) and len(got) == min(8, dimensions)
        assert np.linalg.norm(matrix @ vectors - vectors * got) < 1e-12 * values[0] * math.sqrt(dimensions)
        assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-13)


def test_whitening_equals_numpy_and_leaves_out_broken_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20)) / 10).astype(np.float32).tolist()
    vectors += [vectors[0]] * 300  # made-up copies of one vector
    broken = [None, [None] + vectors[0][1:], [math.nan] * 20, [math.inf] * 20]
    rows = spark.createDataFrame([(str(i), v, 1, None) for i, v in enumerate(vectors + broken)], SCHEMA).repartition(5)
    check(whitening.whiten(rows, components=3).collect(), vectors, 3)


def test_few_vectors_short_ones_and_none(spark):
    whiten = lambda vectors: whitening.whiten(spark.createDataFrame(
        [(str(i), v, 1, None) for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert whiten([]) == whiten([None]) == whiten([[]]) == []
    assert [r.whitened for r in whiten([[1.0, 2.0]] * 3)] == [[]] * 3
    assert all(np.allclose(np.abs(r.whitened), 1) and len(r.whitened) == 1 for r in whiten([[0.5], [0.5, 1.0]]))
    far = whiten([[3e38, 0.0], [0.0, 0.0], [0.0, 1.0]])
    assert all(r.deviation is None or r.deviation > 0 for r in far) and len(far) == 3


def test_query_returns_a_row_for_each_vector_and_component(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").orderBy("vec_id").collect()
    x, centred, values, _ = brute([r.embedding for r in table])
    rows = queries.whitened_embeddings(spark, small_dir).collect()
    assert {r.component for r in rows} == set(range(1, 9)) and len(rows) == 8 * len(table)
    got = np.zeros((len(table), 8))
    place = {r.vec_id: i for i, r in enumerate(table)}
    for r in rows:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
    assert np.allclose(got.T @ got / len(got), np.eye(8), atol=1e-9)
