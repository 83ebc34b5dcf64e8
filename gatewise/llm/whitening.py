"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The covariance matrix is never built. A job over the stored vectors multiplies
it with a few directions at once, and the Jacobi-Davidson method finds the
eigenvectors from such products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewise.session import stored

STEPS_PER_UNIT = 1024  # vector parts are counted in whole steps, so that sums are exact
SHIFT = 100_000
_MOST = float(1 << 31)
INNER_STEPS = 4
MOST_BASIS = 12  # directions kept for each wanted component before the basis is cut back
_BLOCK_ROWS = 4096

Product = Callable[[np.ndarray], np.ndarray]


def _matrices(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Blocks of vectors as whole numbers of steps; shorter vectors are filled up with zeros."""
    for i in range(0, len(column), _BLOCK_ROWS):
        part = column.slice(i, _BLOCK_ROWS)
        values = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        out = np.zeros((len(part), width))
        out[np.arange(width) < part.value_lengths().to_numpy()[:, None]] = values
        yield np.clip(np.floor(out * STEPS_PER_UNIT), -_MOST, _MOST).astype(np.int64) + SHIFT


def _sum_by_dimension(vectors: DataFrame, width: int, columns: int, partial: Callable[[np.ndarray], np.ndarray],
                      kind: str = "double") -> np.ndarray:
    """Sum over all vectors of a (dimensions x columns) matrix that ``partial`` makes of each block."""
    names = [f"c{i}" for i in range(columns)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(x) for batch in batches for x in _matrices(batch["vector"], width))
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(np.arange(len(total)), pa.int32()), *map(pa.array, total.T)], ["at", *names])

    summed = vectors.select("vector").mapInArrow(add, "at int, " + ", ".join(f"{c} {kind}" for c in names)) \
        .groupBy("at").agg(*[F.sum(c).alias(c) for c in names]).orderBy("at").toArrow()
    return np.stack([summed[c].to_numpy() for c in names], axis=1)


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What ``new`` adds to the span of an orthonormal ``basis``, as orthonormal columns."""
    for _ in range(2):  # once more, for what rounding leaves
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-8]
    return new


def _corrections(product: Product, found: np.ndarray, values: np.ndarray, vectors: np.ndarray,
                 residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (I - QQ')(V - value)(I - QQ') t = -residual, one for each column, by MINRES.

    Q holds the components found so far and the current vectors. Each step of
    the recurrences takes one product for all columns. MINRES takes the
    shortest residual over the Krylov space, here from its tridiagonal matrix.
    """
    fixed = np.concatenate([found, vectors], axis=1)
    project = lambda x: x - fixed @ (fixed.T @ x)
    start = project(-residuals)
    size = np.linalg.norm(start, axis=0)
    krylov, tri = [start / np.maximum(size, 1e-300)], np.zeros((INNER_STEPS + 1, INNER_STEPS, len(values)))
    for step in range(INNER_STEPS):
        new = project(product(krylov[-1]) - krylov[-1] * values)
        for _ in range(2):
            for row, old in enumerate(krylov):
                part = (old * new).sum(axis=0)
                tri[row, step] += part
                new = new - old * part
        tri[step + 1, step] = np.linalg.norm(new, axis=0)
        krylov.append(new / np.maximum(tri[step + 1, step], 1e-300))
    out = np.zeros_like(start)
    for i, length in enumerate(size):
        right = np.zeros(INNER_STEPS + 1)
        right[0] = length
        weights = np.linalg.lstsq(tri[:, :, i], right, rcond=1e-12)[0]
        out[:, i] = sum(w * k[:, i] for w, k in zip(weights, krylov))
    return project(out)


def leading_components(product: Product, dimensions: int, wanted: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix, by Jacobi-Davidson.

    ``product`` multiplies the matrix with some columns. Each round takes the
    best vectors within a growing basis (Rayleigh-Ritz), locks those whose
    residual is down to rounding, and adds corrections for the rest.
    """
    wanted = min(wanted, dimensions)
    found, values = np.zeros((dimensions, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((dimensions, wanted)), found)
    image = product(basis)
    scale = 0.0
    while True:
        inner = basis.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(scale, abs(theta[0]))
        open_ = min(wanted - len(values), len(theta))
        residuals = image[:, :open_] - basis[:, :open_] * theta[:open_]
        residuals -= found @ (found.T @ residuals)
        small = np.linalg.norm(residuals, axis=0) <= 8 * np.sqrt(dimensions) * np.finfo(float).eps * scale
        whole = basis.shape[1] + len(values) == dimensions  # the basis spans everything, so its vectors are exact
        lock = open_ if whole else int(np.argmin(np.append(small, False)))
        found, values = np.concatenate([found, basis[:, :lock]], axis=1), np.append(values, theta[:lock])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], found[:, order]
        basis, image, theta, residuals = basis[:, lock:], image[:, lock:], theta[lock:open_], residuals[:, lock:]
        if basis.shape[1] > MOST_BASIS * wanted:
            basis, image = basis[:, :2 * wanted], image[:, :2 * wanted]
        new = _corrections(product, found, theta, basis[:, :len(theta)], residuals)
        new = _orthonormal(new, np.concatenate([found, basis], axis=1))
        if not new.shape[1]:  # corrections are lost in rounding: go on from a direction not yet seen
            seed += 1
            new = _orthonormal(np.random.default_rng(seed).standard_normal((dimensions, 1)),
                               np.concatenate([found, basis], axis=1))
        basis, image = np.concatenate([basis, new], axis=1), np.concatenate([image, product(new)], axis=1)


def whiten(rows: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Coordinates of each vector along the leading components, scaled to variance one.

    Vector parts are rounded down to 1/1024 first, so all sums are exact. One row
    per vector: ``id``, ``n`` (vectors), ``deviation`` (n^2 times the squared
    distance from the mean, exact; null beyond 64 bits), and arrays over the
    components: ``whitened`` and ``explained`` (share of the whole variance).
    ``identity_error`` is the largest difference between the covariance of
    ``whitened`` and the identity matrix.

    Vectors that are null or have null or non-finite parts are left out. Shorter
    vectors count as filled up with zeros, and parts beyond 2^21 as that bound.
    Components without variance are left out, so a table with a single distinct
    vector has none. Equal rows count as often as they occur. Other columns are
    ignored; without any vector there are no rows.
    """
    vector = F.col(vector_col)
    fine = vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = stored(rows.filter(fine).select(F.col(id_col).alias("id"), vector.alias("vector")), "vectors")
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = (f"id {vectors.schema['id'].dataType.simpleString()}, n long, deviation long, whitened array<double>, "
              "explained array<double>, identity_error double")
    if not width:
        return vectors.limit(0).select("id").join(rows.sparkSession.createDataFrame([], schema).drop("id"))
    sums = _sum_by_dimension(vectors, width, 1, lambda x: x.sum(axis=0)[:, None], "long")[:, 0]
    mean = sums / n
    variances = _sum_by_dimension(vectors, width, 1, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None])[:, 0] / n

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def centred(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ directions)
        return _sum_by_dimension(vectors, width, directions.shape[1], centred) / n

    values, directions = leading_components(covariance_times, width, components)
    some = values > 1e-12 * max(variances.sum(), 1e-300)
    values, directions = values[some], directions[:, some]
    scaled, explained = directions / np.sqrt(values), values / variances.sum() if len(values) else values

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaled
        return np.concatenate([y.sum(axis=0)[:, None], y.T @ y], axis=1)

    error = 0.0
    if len(values):
        moment = _sum_by_dimension(vectors, width, len(values) + 1, moments) / n
        error = float(np.abs(moment[:, 1:] - np.outer(moment[:, 0], moment[:, 0]) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for x in _matrices(batch["vector"], width):
                off = n * x - sums
                exact = (off.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                lists = lambda m: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(values), pa.int32()),
                                                           pa.array(np.ascontiguousarray(m).ravel()))
                yield pa.record_batch({
                    "id": batch["id"].slice(done, len(x)), "n": np.full(len(x), n),
                    "deviation": pa.array((off * off).sum(axis=1), mask=~exact), "whitened": lists((x - mean) @ scaled),
                    "explained": lists(np.tile(explained, (len(x), 1))), "identity_error": np.full(len(x), error)})
                done += len(x)

    return vectors.mapInArrow(project, schema)
