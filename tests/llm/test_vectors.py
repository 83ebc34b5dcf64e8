import numpy as np

from gatewise.llm import vectors
from gatewise.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows):
    """Compare all pairs of rows with the same label."""
    fine = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links = {i: set() for i in range(len(rows))}
    for i, (_, v, label) in enumerate(rows):
        for j, (_, w, other) in enumerate(rows[:i]):
            if label is not None and label == other and fine(v) and fine(w) and len(v) == len(w):
                a, b = np.array(v, float), np.array(w, float)
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        reach, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reach
            reach |= new
            todo += new
        least = min(rows[j][0] for j in reach)
        out.append((vec_id, len(links[i]), least, vec_id == least))
    return sorted(out)


def made_up():
    rng = np.random.default_rng(2)
    unit = lambda v: [float(np.float32(x)) for x in v / np.linalg.norm(v)]
    rows = [(i, unit(rng.standard_normal(16)), int(i % 3)) for i in range(300)]
    for i in range(300, 700):  # chains of near copies
        base = np.array(rows[int(rng.integers(0, 20)) if i < 450 else i - 20][1])
        rows.append((i, unit(base + 0.035 * rng.standard_normal(16)), int(rng.integers(0, 3))))
    rows += [(700 + i, [1.0] * 16, 1) for i in range(40)] + [(750, [2.0] * 16, 1), (751, [2.0] * 16, 2)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 5, [3.0] * 5]
    return rows + [(800 + i, v, 1) for i, v in enumerate(odd)] + [(900, [1.0] * 16, None), (901, [1.0] * 16, None)]


def test_links_and_components_match_brute_force(spark, monkeypatch):
    rows = made_up()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == brute(rows)
    monkeypatch.setattr(vectors, "TILE_ROWS", 8)  # crowded filters in many tiles
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == brute(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0), (None, None, None)]
    from pyspark.sql import functions as F
    table = spark.createDataFrame(rows, SCHEMA).select("*", F.lit(1).alias("node"), F.lit(1).alias("filter"))
    got = near_duplicate_vectors(table).collect()
    assert sorted((r.n_links, r.component_id or 0) for r in got) == [(0, 0), (2, 1), (2, 1), (2, 1)]


def test_stored_vectors(spark, data_root):
    table = spark.read.parquet(str(data_root / "sf0.01" / "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == brute(rows)
