"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words. Almost every window of a corpus is
unique, so a count-min sketch first tells which windows may repeat; only those
are shuffled and counted exactly.

The sketch doesn't count windows but their signatures. The signature of a window
is its smallest hash of ``ANCHOR_WORDS`` consecutive words. Equal windows have
equal signatures at different places, so a repeated window always has a
signature that is counted twice, while neighbouring windows mostly share one:
the sketch takes up about 7% of the places in the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewise.llm.words import Words, mix, run_hashes, run_starts, sliding, words_of
from gatewise.session import stored

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SKETCH_ROWS = 2
# Counters in a row, as a power of two. They follow the size of the corpus; at most, the driver and each task hold 128 MB of flags.
LEAST_SKETCH_BITS, MOST_SKETCH_BITS = 22, 29
_BYTES_PER_COUNTER = 4  # of text; about one signature for 20 counters
_SEGMENT_BITS = 21  # counters that are merged together
_SIGNATURES_PER_SHARD = 150_000
_NO_RUN = np.uint64(0xFFFFFFFFFFFFFFFF)


def _signatures(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows and the signature of each."""
    anchor = min(ANCHOR_WORDS, window)
    runs = np.where(run_starts(words, anchor), run_hashes(hashes, anchor), _NO_RUN)
    starts = np.flatnonzero(run_starts(words, window))
    return starts, sliding(runs, window - anchor + 1)[starts] if len(starts) else np.zeros(0, np.uint64)


def _signature_places(words: Words, window: int) -> np.ndarray:
    """The hash at each place whose run of words is the signature of some window, once per place."""
    anchor = min(ANCHOR_WORDS, window)
    hashes = words.hashes()
    starts, signature = _signatures(words, hashes, window)
    if not len(starts):
        return signature
    width = window - anchor + 1
    of_start = np.zeros(len(hashes) + width, dtype=np.uint64)
    of_start[starts + width - 1] = signature
    runs = run_hashes(hashes, anchor)
    # Signatures of the windows around a place are at most its own hash, and equal to it if it is one of them.
    largest = sliding(of_start, width, np.maximum)[:len(runs)]
    return runs[(largest == runs) & run_starts(words, anchor)]


def _slots(signatures: np.ndarray, row: int, bits: int) -> np.ndarray:
    # Signatures are minima, so they crowd near zero until they are mixed again.
    return (mix(signatures) >> np.uint64((64 - bits) * row)) & np.uint64((1 << bits) - 1)


class RepeatSketch:
    """Tells for a signature whether it may have been counted more than once; it never misses one that was."""

    def __init__(self, flags: list[np.ndarray]):
        self.flags = flags

    def may_repeat(self, signatures: np.ndarray) -> np.ndarray:
        out = np.ones(len(signatures), dtype=bool)
        for row, flags in enumerate(self.flags):
            slots = _slots(signatures, row, len(flags).bit_length() + 2)
            out &= (flags[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return out


def sketch_repeats(texts: DataFrame, window: int) -> tuple[RepeatSketch, int]:
    """Count signatures of column ``text`` in a sketch; also returns how many there are.

    Each task sends the counters it has raised, cut into segments; segments are
    merged where they meet, and only a flag per counter reaches the driver.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // _BYTES_PER_COUNTER).bit_length(), LEAST_SKETCH_BITS), MOST_SKETCH_BITS)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [_signature_places(w, window) for b in batches for w in words_of(b["text"])]
        seen = np.concatenate([np.zeros(0, np.uint64), *seen])
        for row in range(SKETCH_ROWS):
            slots, counts = np.unique(_slots(seen, row, bits).astype(np.uint32), return_counts=True)
            if len(slots):
                segment, first = np.unique(slots >> _SEGMENT_BITS, return_index=True)
                parts = np.split(slots, first[1:]), np.split(np.minimum(counts, 2).astype(np.uint8), first[1:])
                total = np.add.reduceat(counts, first) if row == 0 else np.zeros(len(first), np.int64)
                yield pa.record_batch({
                    "segment": pa.array(segment.astype(np.int32) + (row << (bits - _SEGMENT_BITS)), pa.int32()),
                    "slots": pa.array([p.tobytes() for p in parts[0]], pa.binary()),
                    "counts": pa.array([p.tobytes() for p in parts[1]], pa.binary()), "total": total})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict = defaultdict(lambda: np.zeros(1 << _SEGMENT_BITS, dtype=np.uint8))
        totals: dict = defaultdict(int)
        for batch in batches:
            for segment, slots, counts, total in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                at = np.frombuffer(slots, np.uint32) & np.uint32((1 << _SEGMENT_BITS) - 1)
                mine = counters[segment]
                mine[at] = np.minimum(mine[at] + np.frombuffer(counts, np.uint8), 2)
                totals[segment] += total
        for segment, mine in counters.items():
            yield pa.record_batch({"segment": pa.array([segment], pa.int32()), "total": [totals[segment]],
                                   "flags": pa.array([np.packbits(mine > 1, bitorder="little").tobytes()], pa.binary())})

    segments = SKETCH_ROWS << (bits - _SEGMENT_BITS)
    merged = texts.select("text").mapInArrow(partial, "segment int, slots binary, counts binary, total long") \
        .repartition(segments, "segment").mapInArrow(merge, "segment int, total long, flags binary").toArrow()
    size = 1 << (_SEGMENT_BITS - 3)
    flags = np.zeros(segments * size, dtype=np.uint8)
    for segment, part in zip(merged["segment"].to_pylist(), merged["flags"]):
        flags[segment * size:(segment + 1) * size] = np.frombuffer(part.as_buffer(), np.uint8)
    return RepeatSketch(np.split(flags, SKETCH_ROWS)), sum(merged["total"].to_pylist())


_WINDOWS = np.dtype([("hash", "<u8"), ("check", "<u8"), ("text", "<i8"), ("start", "<i4"), ("many", "?")])


def _combined(windows: np.ndarray) -> np.ndarray:
    """One entry for each distinct window, sorted; ``many`` tells that it stands for several."""
    windows = windows[np.lexsort((windows["check"], windows["hash"]))]
    fresh = np.ones(len(windows), dtype=bool)
    fresh[1:] = (windows["hash"][1:] != windows["hash"][:-1]) | (windows["check"][1:] != windows["check"][:-1])
    first = np.flatnonzero(fresh)
    out = windows[first]
    if len(first):
        out["many"] = np.logical_or.reduceat(windows["many"], first) | (np.diff(np.r_[first, len(windows)]) > 1)
    return out


def _unique_suspects(texts: DataFrame, sketch: Broadcast, window: int, shards: int) -> DataFrame:
    """(key, starts): windows that the sketch suspects but that occur once, by text.

    Windows are told apart by 128 bits of hash. Each task first combines equal
    windows, so a passage in very many texts sends one entry per task.
    """
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done, found = batch["key"].to_numpy(), 0, [np.zeros(0, _WINDOWS)]
            for words in words_of(batch["text"]):
                hashes = words.hashes()
                starts, signature = _signatures(words, hashes, window)
                starts = starts[sketch.value.may_repeat(signature)]
                if len(starts):
                    part = np.zeros(len(starts), _WINDOWS)
                    text = np.searchsorted(words.first, starts, side="right") - 1
                    part["hash"] = run_hashes(hashes, window)[starts]
                    part["check"] = run_hashes(hashes, window, seed=1)[starts]
                    part["text"], part["start"] = keys[done + text], starts - words.first[text]
                    found.append(part)
                done += words.n
            windows = _combined(np.concatenate(found))
            shard = (windows["hash"] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            numbers, first = np.unique(shard, return_index=True)
            parts = np.split(windows, first[1:])
            yield pa.record_batch({"shard": pa.array(numbers.astype(np.int32), pa.int32()), **{
                name: pa.array([p[name].tobytes() for p in parts[:len(numbers)]], pa.binary()) for name in _WINDOWS.names}})

    def unique(shard: pa.Table) -> pa.Table:
        windows = np.zeros(sum(len(x.as_buffer()) for x in shard["many"]), _WINDOWS)
        for name in _WINDOWS.names:
            windows[name] = np.frombuffer(b"".join(x.as_buffer() for x in shard[name]), _WINDOWS[name])
        windows = _combined(windows)
        windows = windows[~windows["many"]]
        return pa.table({"key": np.ascontiguousarray(windows["text"]), "start": np.ascontiguousarray(windows["start"])})

    columns = ", ".join(f"{name} binary" for name in _WINDOWS.names)
    return texts.mapInArrow(suspects, f"shard int, {columns}").groupBy("shard") \
        .applyInArrow(unique, "key long, start int").groupBy("key").agg(F.collect_list("start").alias("starts"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept``, the words that stay.

    A word goes when it lies in a window of ``window`` words (split at ASCII
    white space, taken as they are) whose word sequence also starts somewhere
    else in the table, the same document included. All windows are judged on the
    input. Kept words are joined by single spaces. Null, empty and short texts
    lose nothing (null becomes an empty text); a repeated row loses all its
    windows. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("key"))
    sketch, signatures = sketch_repeats(texts, window)
    sketch = docs.sparkSession.sparkContext.broadcast(sketch)
    unique = stored(_unique_suspects(texts.select("key", "text"), sketch, window,
                                     1 + signatures // _SIGNATURES_PER_SHARD), "unique-windows")

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def without_repeats(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, unique_starts in batches:
            done = 0
            for words in words_of(texts):
                starts, signature = _signatures(words, words.hashes(), window)
                repeated = np.zeros(len(words.start) + 1, dtype=np.int32)
                repeated[starts] = sketch.value.may_repeat(signature)
                own = unique_starts.slice(done, words.n)
                counts = own.value_lengths().fill_null(0).to_numpy()
                repeated[np.repeat(words.first[:-1], counts) + own.flatten().to_numpy()] = 0
                ends = np.zeros_like(repeated)
                ends[window:] = repeated[:-window] if len(repeated) > window else 0
                kept = words.select(np.cumsum(repeated - ends)[:-1] == 0)
                done += words.n
                yield pa.StructArray.from_arrays(
                    [pa.array(words.counts()), pa.array(words.counts() - kept.counts()), kept.texts()],
                    names=["n_words", "n_removed", "kept"])

    return texts.join(unique, "key", "left") \
        .select(F.col("id").alias(id_col), without_repeats("text", "starts").alias("result")).select(id_col, "result.*")
