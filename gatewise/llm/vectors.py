"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it holds the vectors whose inner product with it
exceeds a threshold. Vectors that point nearly the same way share filters with
high probability, others hardly ever. The directions form random product codes:
each half of the coordinates has its own codewords, and every pair of codewords
is a direction. So a vector's filters are decoded from two short lists of inner
products instead of being tried one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewise.llm.components import connected_components
from gatewise.session import stored

CODES = 8  # independent product codes
FILTERS_PER_CODE = 6  # filters of one code that hold a vector, on average
LEAST_CODEWORDS = 32
TILE_ROWS = 2048


class ProductCodes:
    """Random codewords, and the threshold at which ``FILTERS_PER_CODE`` filters of a code hold a random vector."""

    def __init__(self, dimensions: int, codewords: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.codewords, halves = codewords, (dimensions // 2, dimensions - dimensions // 2)
        # Random rotations make the two halves of any vector alike in length.
        self.rotations = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(CODES)]
        self.words = [[rng.standard_normal((codewords, max(h, 1)))[:, :h] for h in halves] for _ in range(CODES)]
        self.threshold = NormalDist().inv_cdf(1 - min(0.5, FILTERS_PER_CODE / codewords ** 2))

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for all filters that hold each unit vector, in ascending order."""
        rows, found = [], []
        for code in range(CODES):
            turned = vectors @ self.rotations[code]
            left, right = self.words[code]
            a, b = turned[:, :left.shape[1]] @ left.T, turned[:, left.shape[1]:] @ right.T
            # A codeword can only take part if it reaches the threshold with the best partner.
            i, x = np.nonzero(a >= self.threshold - b.max(axis=1, keepdims=True))
            k, y = np.nonzero(a[i, x][:, None] + b[i] >= self.threshold)
            rows.append(i[k])
            found.append((code * self.codewords + x[k]) * self.codewords + y)
        rows, found = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((found, rows))
        return rows[order], found[order]


def _unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _with_filters(vectors: DataFrame, codes) -> DataFrame:
    @F.arrow_udf("array<int>")
    def filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                rows, found = codes.value.filters(_unit_vectors(part))
                offsets = np.searchsorted(rows, np.arange(len(part) + 1))
                parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32())))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return vectors.withColumn("filters", filters("vector"))


def _tiles(members: DataFrame) -> DataFrame:
    """Cut filters with many members into blocks, and give each pair of blocks a tile of its own.

    Pairs inside a filter are compared by tile, so a crowded filter spreads over
    many tasks and a tile never holds more than about two blocks.
    """
    crowded = stored(members.groupBy("group", "filter").agg(F.count("*").alias("n")).filter(F.col("n") > TILE_ROWS)
                     .select("group", "filter", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("blocks")), "crowded")
    blocks = F.coalesce("blocks", F.lit(1))
    return members.join(crowded, ["group", "filter"], "left") \
        .withColumns({"block": F.pmod(F.hash("node"), blocks), "other": F.explode(F.sequence(F.lit(0), blocks - 1))}) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def _compare(least_cosine: float):
    """Links inside one tile: for each vector how many copies it is linked to, and links that connect it."""
    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        current = key[1].as_py()
        same = key[2] == key[3]
        units, node = _unit_vectors(tile["vector"]), tile["node"].to_numpy()
        copies, block = tile["copies"].to_numpy(), tile["block"].to_numpy()
        lists = tile["filters"].combine_chunks()
        counts = lists.value_lengths().to_numpy()
        earlier = np.full((len(tile), counts.max()), -1, dtype=np.int64)
        earlier[np.repeat(np.arange(len(tile)), counts),
                np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)] = lists.flatten().to_numpy()
        earlier[earlier >= current] = -1
        linked = np.zeros(len(tile), dtype=np.int64)
        root = np.arange(len(tile))
        pairs = []
        for i in range(0, len(tile), 256):
            a, b = np.nonzero(units[i:i + 256] @ units.T >= least_cosine)
            a += i
            keep = (a < b) if same else (block[a] == key[2].as_py()) & (block[b] == key[3].as_py())
            a, b = a[keep], b[keep]
            # A pair counts in the first filter that holds both, so that no pair counts twice.
            for j in range(0, len(a), 4096):
                x, y = a[j:j + 4096], b[j:j + 4096]
                again = np.zeros(len(x), dtype=bool)
                for column in range(earlier.shape[1]):
                    f = earlier[x, column]
                    open_ = np.flatnonzero((f >= 0) & ~again)
                    if not len(open_):
                        break
                    again[open_] = (earlier[y[open_]] == f[open_, None]).any(axis=1)
                x, y = x[~again], y[~again]
                np.add.at(linked, x, copies[y])
                np.add.at(linked, y, copies[x])
                pairs.append(np.stack([x, y]))
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
        while True:  # the least member reachable inside the tile
            low = root.copy()
            np.minimum.at(low, a, root[b])
            np.minimum.at(low, b, root[a])
            low = low[low]
            if (low == root).all():
                break
            root = low
        some = linked > 0
        return pa.table({"node": node[some], "links": linked[some], "next": node[root[some]]})
    return compare


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least_cosine: float = 0.98) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of the same label are linked when their cosine, in double
    precision, is at least ``least_cosine``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the vector of that id. A vector without label, or
    that is null, zero or has null or non-finite parts, links with nothing.
    Equal vectors are compared once and counted as often as they occur. Vectors
    of different lengths are never linked. Other columns are ignored; ids are
    expected to be unique, and equal ids count as one row each.

    Filters are random, so a pair just above the least cosine can be missed,
    though rarely; more codes or more filters per code make it rarer.
    """
    vector = F.col(vector_col)
    size = F.array_max(F.transform(vector, F.abs))
    fine = F.col(label_col).isNotNull() & ~F.exists(vector, F.isnull) & (size > 0) & (size < float("inf"))
    group = F.struct(F.size(vector).alias("size"), F.col(label_col).cast("string").alias("label"))
    vectors = stored(rows.select(F.col(id_col).alias("id"), F.when(fine, group).alias("group"),
                                 F.when(fine, vector).alias("vector"))
                     .withColumn("node", F.when(F.col("group").isNotNull(), F.xxhash64("group", "vector"))), "vectors")
    distinct = stored(vectors.filter("node is not null").groupBy("node", "group", "vector")
                      .agg(F.count("*").alias("copies"), F.min("id").alias("least_id")), "distinct-vectors")
    found = rows.sparkSession.createDataFrame([], "node long, links long, next long")
    for size, n in distinct.groupBy("group.size").count().collect():  # each length of vectors has its own codes
        codes = rows.sparkSession.sparkContext.broadcast(ProductCodes(size, max(LEAST_CODEWORDS, math.isqrt(n) // 4)))
        held = stored(_with_filters(distinct.filter(F.col("group.size") == size), codes).drop("least_id"), "filters")
        tiles = _tiles(held.withColumn("filter", F.explode("filters")))
        found = found.union(tiles.groupBy("group", "filter", "low", "high")
                            .applyInArrow(_compare(least_cosine), found.schema))
    found = stored(found, "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("next").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = distinct.join(counts, "node", "left").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = linked.join(least, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "id")
    return vectors.join(linked, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
