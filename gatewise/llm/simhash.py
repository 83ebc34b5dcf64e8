"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.functions.columns import unused_name
from gatewise.llm.components import connected_components
from gatewise.llm.words import Words, words_of
from gatewise.session import stored

HASH_SEED = 42
_LANES = np.uint64(0x0001000100010001)
_LANE_ROWS = 1 << 15  # a 16-bit lane holds the count of this many shingles


def _shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``length`` words joined by spaces, and the offsets of each text's runs.

    A text of fewer words is one run; a text without words has none.
    """
    count = words.counts()
    text, begin = words.joined()
    text = text.tobytes()
    runs = np.where(count > 0, np.maximum(count - length + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    head = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    tail = head + np.repeat(np.minimum(count, length), runs)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[i:j], HASH_SEED) for i, j in zip(begin[head].tolist(), (begin[tail] - 1).tolist())]
    return np.array(hashes, dtype=np.uint64), first


def _majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text the 64 bits that more than half of its hashes have; zero for a text without hashes."""
    out = np.zeros(len(first) - 1, dtype=np.uint64)
    total = np.diff(first)
    full = np.flatnonzero(total)
    if not len(full):
        return out
    cuts = np.union1d(first[:-1][full], np.arange(0, len(hashes), _LANE_ROWS))
    of_text = np.searchsorted(cuts, first[:-1][full])
    for shift in range(16):  # bits shift, shift + 16, shift + 32 and shift + 48, counted in four lanes
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, cuts)
        for lane in range(4):
            ones = np.add.reduceat((lanes >> np.uint64(16 * lane)) & np.uint64(0xFFFF), of_text)
            out[full] |= (2 * ones > total[full].astype(np.uint64)).astype(np.uint64) << np.uint64(shift + 16 * lane)
    return out


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text column as a long.

    A-Z are lower-cased, words split at ASCII white space, and every run of
    ``shingle_words`` words counts as often as it occurs. Null and empty texts
    have fingerprint zero.
    """
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_majority_bits(*_shingle_hashes(w, shingle_words)) for w in words_of(texts, lower=True)]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return simhash(text)


def linked_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has one row per fingerprint in column ``fingerprint``. Of two
    fingerprints within the distance, one 32-bit half differs in at most half of
    that many bits. So every fingerprint emits, for both of its halves, all
    variants within half the radius; they meet the plain halves of the others,
    and colliding pairs are checked on all 64 bits inside the join. Adaptive
    execution splits the partitions of crowded halves.
    """
    radius = max_distance // 2
    flips = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(32), k)]
    value = F.col("fingerprint")
    halves = prints.select(value, F.posexplode(F.array(value.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(value, 32)))
                           .alias("half", "bits"))
    meeting = halves.select(F.col("fingerprint").alias("b"), "half", "bits")
    variants = halves.select(F.col("fingerprint").alias("a"), "half", F.explode(
        F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("bits").bitwiseXOR(flip))).alias("bits"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return variants.join(meeting, ["half", "bits"]).filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def fingerprint_components(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(fingerprint, component) for fingerprints linked to others, directly or through others."""
    distinct = prints.select("fingerprint").distinct()
    return connected_components(linked_fingerprints(distinct, max_distance)) \
        .withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over
    fingerprints at most ``max_distance`` bits apart. Other columns are ignored.
    Documents without words share fingerprint zero and are linked like any
    other. Repeated rows stay; an empty table gives no rows; a null id never
    names a component unless all of its documents lack one.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fingerprint")),
                    "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    root = F.coalesce("component", "fingerprint")
    groups = least.join(fingerprint_components(prints, max_distance), "fingerprint", "left").withColumn("root", root)
    ids = groups.join(groups.groupBy("root").agg(F.min("least_id").alias("component_id")), "root") \
        .select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_distance: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, of which each near-duplicate group keeps exactly one.

    The row with the smallest id stays (null ids last, equal ids by content);
    of fully equal rows, one stays.
    """
    content = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    rows = stored(docs.select(F.col(id_col).alias("id"), content.alias("content"),
                              fingerprint(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "content")
    best = rows.groupBy("fingerprint").agg(F.min(order).alias("row")) \
        .join(fingerprint_components(rows, max_distance), "fingerprint", "left") \
        .groupBy(F.coalesce("component", "fingerprint").alias("root")).agg(F.min("row").alias("row")) \
        .select("row.id", "row.content")
    mark = unused_name(docs, "content")
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("best.id")) & (F.col(f"d.{mark}") == F.col("best.content"))
    kept = docs.withColumn(mark, content).alias("d").join(best.alias("best"), same, "left_semi")
    return kept.dropDuplicates([id_col, mark]).drop(mark)
