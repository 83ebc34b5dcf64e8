"""Text quality: random-indexing word vectors and a small neural classifier.

Every word has a fixed sparse random vector. The vector of a word in use is the
sum of the random vectors of its neighbours over the whole corpus, so words used
alike get similar vectors. A text is the mean of its words' vectors, and a
two-layer network turns that into a calibrated probability.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.llm.words import Words, byte_set, mix, words_of

# Words are runs of letters and digits, or runs of other visible characters.
_SPACE, _ALNUM = b"\x20\x09\x0a\x0b\x0c\x0d", bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_KINDS = np.where(byte_set(_ALNUM), 1, np.where(byte_set(_SPACE), 0, 2)).astype(np.uint8)

WORD_ROWS = 1 << 14  # words share rows by hash
DIMENSIONS = 64
ONES = 4  # non-zero parts of a random vector
REACH = 2  # neighbours on each side
_BLOCK = 256  # rows that are summed together


def _rows(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(50)).astype(np.int64)


def _random_parts() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero parts of each row's random vector."""
    draws = mix(np.arange(1, WORD_ROWS * ONES + 1, dtype=np.uint64).reshape(ONES, WORD_ROWS))
    return (draws % np.uint64(DIMENSIONS)).astype(np.int64), np.where(draws >> np.uint64(63), 1.0, -1.0)


def learn_word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit vectors of all word rows from the neighbours of every word in every text.

    The table has a fixed size (4 MB). Tasks sum their own texts first; the
    partial tables are added up block by block on the executors.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, signs = _random_parts()
        table = np.zeros(WORD_ROWS * DIMENSIONS)
        for batch in batches:
            for words in words_of(batch["text"], _KINDS):
                row, text = _rows(words), words.text_of_word()
                for step in range(1, REACH + 1):
                    near = np.flatnonzero(text[step:] == text[:-step])
                    for a, b in ((row[near], row[near + step]), (row[near + step], row[near])):
                        for part, sign in zip(parts, signs):
                            table += np.bincount(a * DIMENSIONS + part[b], sign[b], minlength=len(table))
        blocks = table.astype(np.float32).reshape(-1, _BLOCK * DIMENSIONS)
        some = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch({"block": pa.array(some, pa.int32()),
                               "sums": pa.array([blocks[i].tobytes() for i in some], pa.binary())})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict = defaultdict(lambda: np.zeros(_BLOCK * DIMENSIONS))
        for batch in batches:
            for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                blocks[block] += np.frombuffer(sums.as_buffer(), np.float32)
        for block, sums in blocks.items():
            yield pa.record_batch({"block": pa.array([block], pa.int32()), "sums": pa.array([sums.tobytes()], pa.binary())})

    schema = "block int, sums binary"
    summed = docs.select(F.col(text_col).alias("text")).mapInArrow(partial, schema) \
        .repartition(WORD_ROWS // _BLOCK, "block").mapInArrow(total, schema).toArrow()
    table = np.zeros((WORD_ROWS // _BLOCK, _BLOCK * DIMENSIONS))
    for block, sums in zip(summed["block"].to_pylist(), summed["sums"]):
        table[block] = np.frombuffer(sums.as_buffer())
    table = table.reshape(WORD_ROWS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(used: np.ndarray) -> np.ndarray:
    """Mean of a text's word vectors, then how alike neighbouring words are (1 where a word repeats itself)."""
    out = np.zeros(DIMENSIONS + 1, dtype=np.float32)
    if len(used):
        out[:-1] = used.mean(axis=0)
    if len(used) > 1:
        out[-1] = np.einsum("ij,ij->", used[1:], used[:-1]) / (len(used) - 1)
    return out


def text_vectors(docs: DataFrame, word_vectors: np.ndarray, text_col: str = "text") -> Column:
    """The pooled word vectors of each text; texts without words have the zero vector."""
    shared = docs.sparkSession.sparkContext.broadcast(word_vectors)

    @F.arrow_udf("array<float>")
    def pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            means = []
            for words in words_of(texts, _KINDS):
                row, first = _rows(words), words.first.tolist()
                means += [_pooled(shared.value[row[i:j]]) for i, j in zip(first, first[1:])]
            flat = np.concatenate([np.zeros(0, np.float32), *means])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(means) + 1) * (DIMENSIONS + 1), pa.int32()), pa.array(flat))

    return pool(F.col(text_col))


@dataclass
class Classifier:
    """A two-layer network over standardised vectors, with a temperature for its log-odds."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x) / self.temperature, -50, 50)))


def _loss(log_odds: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, log_odds) - y * log_odds))


def fit_classifier(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, rate: float = 0.01,
                   decay: float = 1e-3, seed: int = 11) -> Classifier:
    """Train on four fifths of the rows and set the temperature on the rest.

    With fewer than ten rows, or a single class, the share of ones is the
    probability of every text.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Classifier(x.mean(axis=0) if len(x) else np.zeros(x.shape[1]), x.std(axis=0) + 1e-6 if len(x) else np.ones(x.shape[1]),
                       (np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))))
    if len(y) < 10 or y.min() == y.max():
        return model
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    check, train = order[:len(y) // 5], order[len(y) // 5:]
    z, t = (x[train] - model.mean) / model.scale, y[train]
    layers = [rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), np.zeros(hidden),
              np.asarray(model.layers[3])]
    first, second = [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(t), min(len(t), 512))
        zb, tb = z[batch], t[batch]
        h = np.tanh(zb @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -50, 50))) - tb) / len(tb)
        back = error[:, None] * layers[2] * (1 - h * h)
        gradients = [zb.T @ back + decay * layers[0], back.sum(axis=0), h.T @ error + decay * layers[2], error.sum()]
        for i, g in enumerate(gradients):  # Adam
            first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model.layers = tuple(layers)
    odds = model.log_odds(x[check])
    model.temperature = float(min(np.geomspace(0.2, 20, 60), key=lambda t: _loss(odds / t, y[check])))
    return model


def learn_quality(labelled: DataFrame, vector_col: str = "vector", label_col: str = "quality", id_col: str = "doc_id",
                  most_rows: int = 20_000) -> Classifier:
    """Fit the classifier on about ``most_rows`` rows, chosen so that reruns agree.

    The choice goes by a hash of id and vector, so copies of a text are chosen one by one. The id has no other use.
    """
    rows = labelled.select(F.col(vector_col).alias("x"), F.col(label_col).cast("double").alias("y"),
                           F.xxhash64(id_col, vector_col).alias("hash")).dropna(subset=["x", "y"])
    share = most_rows / max(rows.count(), 1)
    sample = rows.filter(F.pmod("hash", F.lit(1 << 30)) / (1 << 30) < share).orderBy("hash", "x", "y").toArrow()
    x = np.array(sample["x"].to_pylist(), dtype=np.float64).reshape(-1, DIMENSIONS + 1)
    return fit_classifier(x, sample["y"].to_numpy())


def quality_score(docs: DataFrame, model: Classifier, vector_col: str = "vector") -> Column:
    """Probability of label 1 for each text vector."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for x in batches:
            yield pa.array(shared.value.probability(x.flatten().to_numpy().astype(np.float64).reshape(len(x), DIMENSIONS + 1)))

    return score(F.col(vector_col))
