"""Benchmark passages inside training texts, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.functions.columns import unused_name
from gatewise.llm.words import LOWER_ALNUM, Words, words_of
from gatewise.session import stored

WINDOW_WORDS = 13
# Benchmark text that one pass over the corpus searches for; more text takes more passes.
PASS_BYTES = 4 << 20

MATCH_TYPE = "n_words long, matches array<struct<start: long, words: long>>, items array<string>"


@dataclass
class TestWindows:
    """The distinct windows of benchmark items, as sorted word numbers, and the items that hold each.

    Words of the benchmark are numbered from 1; 0 stands for any other word and
    for the end of a text, so no match runs across either.
    """

    items: np.ndarray
    vocabulary: np.ndarray  # sorted word hashes
    low: np.ndarray  # first and last key that begins with each window
    high: np.ndarray
    length: np.ndarray
    owners: np.ndarray  # items of window i: owners[first[i]:first[i + 1]]
    first: np.ndarray
    window: int

    @classmethod
    def of(cls, items: list[str], texts: list[str], window: int) -> TestWindows:
        slices = list(words_of(pa.array(texts, pa.string()), LOWER_ALNUM, lower=True))
        hashes = np.concatenate([np.zeros(0, np.uint64), *(w.hashes() for w in slices)])
        counts = np.concatenate([np.zeros(0, np.int64), *(w.counts() for w in slices)])
        start = np.concatenate([[0], np.cumsum(counts)])
        vocabulary, number = np.unique(hashes, return_inverse=True)
        length = np.minimum(counts, window)
        windows = np.where(counts > 0, counts - length + 1, 0)
        names, name = np.unique(np.array(items, dtype=object), return_inverse=True)
        row = np.repeat(np.arange(len(counts)), windows)
        offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (start[row] + offset)[:, None] + np.arange(window)
        words = np.where(np.arange(window) < length[row][:, None], np.append(number + 1, 0)[np.minimum(at, len(number))], 0)
        # An item may repeat a window many times, and many items may share it: each counts once.
        low, sample, same = np.unique(_keys(words), return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([same, name[row]]), axis=1) if len(row) else np.zeros((2, 0), np.int64)
        high = _keys(np.where(words[sample] > 0, words[sample], 0xFFFFFFFF))
        return cls(names, vocabulary, low, high, length[row][sample], pairs[1],
                   np.searchsorted(pairs[0], np.arange(len(low) + 1)), window)


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings of the same order."""
    return np.ascontiguousarray(words, dtype=">u4").view(f"S{4 * words.shape[1]}").ravel()


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every whole number of the ranges first[i]:last[i], and the range it comes from."""
    size = last - first
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + first[owner], owner


def _shard_matches(words: Words, tests: TestWindows) -> tuple[np.ndarray, ...]:
    """Stretches of matched words in one shard of texts (text, start, words), and the items found (text, item).

    The shard's suffix array holds each position from which enough benchmark
    words follow; no other suffix can begin with a window. Each distinct window
    is searched once by bisection, and the words at its places are marked. So
    the work grows with the text, however often text and benchmark repeat themselves.
    """
    none = (np.zeros(0, np.int64),) * 5
    if not len(tests.low) or not len(words.start):
        return none
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    number = np.where(tests.vocabulary[at] == hashes, at + 1, 0)
    n = len(number)
    stops = np.union1d(np.flatnonzero(number == 0), words.first[1:])
    left = stops[np.searchsorted(stops, np.arange(n))] - np.arange(n)  # benchmark words from here on
    # A text border stops the words before it, not the word that stands on it.
    border = (left == 0) & (number > 0)
    left[border] = stops[np.searchsorted(stops, np.flatnonzero(border), side="right")] - np.flatnonzero(border)
    suffixes = np.flatnonzero(left >= tests.length.min())
    if not len(suffixes):
        return none
    steps = np.arange(tests.window)
    ahead = np.append(number, np.zeros(tests.window, number.dtype))[suffixes[:, None] + steps]
    keys = _keys(np.where(steps < left[suffixes][:, None], ahead, 0))
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    begin, end = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    rank, window = _expand(begin, end)
    if not len(rank):
        return none
    place = suffixes[rank]
    edges = np.bincount(place, minlength=n + 1) - np.bincount(place + tests.length[window], minlength=n + 1)
    inside = np.cumsum(edges)[:n] > 0
    text_start = np.zeros(n + 1, dtype=bool)
    text_start[words.first] = True
    heads = np.flatnonzero(inside & (text_start[:-1] | ~np.r_[False, inside[:-1]]))
    tails = np.flatnonzero(inside & (text_start[1:] | ~np.r_[inside[1:], False])) + 1
    text_of = lambda places: np.searchsorted(words.first, places, side="right") - 1
    seen = np.unique(text_of(place) * len(tests.low) + window)
    item, pair = _expand(tests.first[seen % len(tests.low)], tests.first[seen % len(tests.low) + 1])
    found = np.unique(seen[pair] // len(tests.low) * len(tests.items) + tests.owners[item])
    text = text_of(heads)
    return text, heads - words.first[text], tails - heads, found // len(tests.items), found % len(tests.items)


def _search(text: Column, tests) -> Column:
    @F.arrow_udf(MATCH_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words in words_of(texts, LOWER_ALNUM, lower=True):  # each slice leaves at once
                text, start, length, owner, item = _shard_matches(words, tests.value)
                lists = lambda of, values: pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(of, np.arange(words.n + 1)), pa.int32()), values)
                matches = pa.StructArray.from_arrays([pa.array(start), pa.array(length)], names=["start", "words"])
                yield pa.StructArray.from_arrays(
                    [pa.array(words.counts()), lists(text, matches),
                     lists(owner, pa.array(tests.value.items[item], pa.string()))], names=["n_words", "matches", "items"])

    return search(text)


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, into: str = "found", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Add a struct ``into``: number of words, stretches of words that repeat benchmark items, and those items.

    Words are runs of ASCII letters (lower-cased), digits and characters beyond
    ASCII. A word is matched where at least ``window`` words in a row, or all words
    of a shorter item, also stand in an item; a stretch (its first word and its
    length) joins matched words. Items without words match nothing, null texts
    have no words, and items that share an id count as one. An existing column
    ``into`` is replaced.

    Every slice of texts is a shard with its own suffix array, so nothing is
    shuffled. A large benchmark is searched in several passes of bounded size;
    what a pass finds is stored before the next one begins.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        tests = docs.sparkSession.sparkContext.broadcast(
            TestWindows.of(part["item"].to_pylist(), part["text"].to_pylist(), window))
        found = _search(F.col(text_col), tests)
        if k == 0:
            docs = docs.withColumn(into, found)
        else:
            new = unused_name(docs, "found_now")
            both = lambda field, join: join(F.col(into)[field], F.col(new)[field]).alias(field)
            docs = docs.withColumn(new, found).withColumn(into, F.struct(
                F.col(new)["n_words"].alias("n_words"), both("matches", lambda a, b: F.array_sort(F.concat(a, b))),
                both("items", F.array_union))).drop(new)
        if passes > 1:
            docs = stored(docs, "benchmark-matches")
            tests.destroy()
    return docs


def covered_words(matches: Column) -> Column:
    """Number of words inside at least one of the sorted ``matches``."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach"))

    def add(seen: Column, match: Column) -> Column:
        end = match["start"] + match["words"]
        fresh = F.greatest(end - F.greatest(seen["reach"], match["start"]), F.lit(0))
        return F.struct((seen["total"] + fresh).alias("total"), F.greatest(seen["reach"], end).alias("reach"))

    return F.aggregate(matches, start, add)["total"]


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """A text is contaminated when at least a twentieth of its words lie in benchmark matches."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
