"""Language of texts: naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.llm.words import text_slices

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3)
BUCKETS = 1 << 16
_UNUSED = BUCKETS  # n-grams that cross a text border or hold no letter


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it isn't a letter."""
    codes = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            codes[i] = ord(low) if len(low) == 1 else i
    return codes


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams, one row per length; character offsets of the texts; letters per text."""
    text = data.tobytes().decode("utf-8")
    letters = _letter_codes()[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    grams = np.full((len(NGRAM_LENGTHS), len(letters)), _UNUSED, dtype=np.int32)
    for row, n in enumerate(NGRAM_LENGTHS):
        size = len(letters) - n + 1
        if size <= 0:
            continue
        code = np.full(size, n, dtype=np.uint32)
        seen = np.zeros(size, dtype=bool)
        for k in range(n):
            code = (code ^ letters[k:k + size]) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
            seen |= letters[k:k + size] > 0
        grams[row, :size] = np.where(seen, code >> np.uint32(16), _UNUSED)
        for k in range(1, n):
            grams[row, np.maximum(chars[1:] - k, 0)[chars[1:] > chars[:-1]]] = _UNUSED
    return grams, chars, _sums(letters > 0, chars)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for each i; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # languages x (BUCKETS + 1)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        grams, chars, n_letters = _ngrams(data, offsets)
        n = len(offsets) - 1
        if not self.languages:
            return [UNDETERMINED] * n, np.zeros(n)
        # One language after another, so memory doesn't grow with their number.
        best, most, total = np.zeros(n, dtype=np.int64), np.full(n, -np.inf), np.full(n, -np.inf)
        for i, weights in enumerate(self.log_likelihood):
            score = sum(_sums(weights[row], chars) for row in grams)
            best[score > most] = i
            most, total = np.maximum(most, score), np.logaddexp(total, score)
        share = np.exp(most - total)
        known = n_letters > 0
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, share, 0.0)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = 4000) -> LanguageModel:
    """Count n-grams per language over a sample of about ``texts_per_language`` labelled texts each.

    The sample goes by a hash of the text, so reruns agree. Rows without label
    or text teach nothing; with no labelled text at all, every prediction is
    ``und``. The model takes 256 KB for each language.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)))
    shares = labelled.sparkSession.createDataFrame(
        [(lang, i, texts_per_language / sizes[lang]) for i, lang in enumerate(languages)], "lang string, code long, share double")
    unit = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # One small row for each language, as the model on the driver has; texts are not shuffled.
    sample = labelled.join(F.broadcast(shares), "lang").filter(unit < F.col("share")).select("code", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_row, row = batch["code"].to_numpy(), 0
            for data, offsets in text_slices(batch["text"]):
                grams, chars, _ = _ngrams(data, offsets)
                lang = np.repeat(of_row[row:row + len(offsets) - 1], np.diff(chars))
                cells, n = np.unique(np.concatenate([lang * (BUCKETS + 1) + g for g in grams]), return_counts=True)
                yield pa.record_batch({"cell": cells, "n": n})
                row += len(offsets) - 1

    counts = sample.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(len(languages) * (BUCKETS + 1))
    table[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    table = table.reshape(len(languages), -1)
    table[:, _UNUSED] = 0
    weights = np.log((table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    weights[:, _UNUSED] = 0
    return LanguageModel(languages, weights.astype(np.float32))


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct (``lang``, ``score``) for each text of ``docs``: the likeliest language and its probability.

    Texts that are null or hold no letter get ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = [], [np.zeros(0)]
            for data, offsets in text_slices(texts):
                lang, score = shared.value.predict(data, offsets)
                langs += lang
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores))],
                                             names=["lang", "score"])

    return predict(F.col(text_col))
