"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

The corpus operators look at every word of every text. Building a Python string
per word would dominate their cost, so this module keeps words as byte ranges
and 64-bit hashes. Words are maximal runs of *word bytes*; all separators used
here are ASCII, so byte-wise splitting of UTF-8 is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# One slice of texts is processed at a time; its arrays take about 40 bytes per byte of text.
SLICE_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BASE = 0x5851F42D4C957F2B
_WORD_BASE = 0x2545F4914F6CDD1B


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values (the usual xor-shift-multiply finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_set(members: bytes, complement: bool = False) -> np.ndarray:
    """A lookup table telling for each byte value whether it belongs to words."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return ~table if complement else table


# Words split at ASCII white space: [^\x20\x09-\x0D]+
NOT_SPACE = byte_set(b"\x20\x09\x0a\x0b\x0c\x0d", complement=True)
# Words of ASCII digits, lower-case letters and everything beyond ASCII.
LOWER_ALNUM = byte_set(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, dtype=np.uint64)])
                                  for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, powers: _Powers) -> np.ndarray:
    """Position-independent polynomial hashes of values[start:end], from one running sum."""
    up, down = powers.to(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """Words of ``n`` consecutive texts; those of text i are ``first[i]:first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), self.counts())

    def hashes(self) -> np.ndarray:
        return _range_hashes(_BYTE_VALUES[self.data], self.start, self.end, _BYTE_POWERS)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all words, each followed by one space, and where each word begins."""
        size = self.end - self.start + 1
        begin = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.start - begin[:-1], size) + np.arange(begin[-1])
        text = np.append(self.data, np.uint8(0))[at]
        text[begin[1:] - 1] = 0x20
        return text, begin

    def select(self, keep: np.ndarray) -> Words:
        """The same texts with only the words where ``keep`` is true."""
        total = np.concatenate([[0], np.cumsum(keep)])
        return Words(self.data, self.offsets, self.start[keep], self.end[keep], total[self.first])

    def texts(self) -> pa.Array:
        """Each text's words joined by single spaces."""
        text, begin = self.joined()
        lengths = begin[self.first[1:]] - begin[self.first[:-1]]
        text = np.delete(text, begin[self.first[1:][lengths > 0]] - 1)  # no space after the last word
        offsets = np.concatenate([[0], np.cumsum(np.maximum(lengths - 1, 0))])
        return pa.LargeStringArray.from_buffers(self.n, pa.py_buffer(offsets.astype(np.int64)),
                                                pa.py_buffer(text)).cast(pa.string())


def run_hashes(word_hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each word on; the last ``length - 1`` words have none."""
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    values = mix(word_hashes ^ np.uint64(seed)) if seed else word_hashes
    at = np.arange(n)
    return _range_hashes(values, at, at + length, _WORD_POWERS)


def run_starts(words: Words, length: int) -> np.ndarray:
    """Whether a run of ``length`` words from each word on stays inside its text (aligned to run_hashes)."""
    n = max(len(words.start) - length + 1, 0)
    last = np.repeat(words.first[1:], words.counts())
    return np.arange(n) + length <= last[:n]


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of each ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:len(out) - step], out[step:])
        have += step
    return out


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive texts, up to ``max_bytes`` or a single longer text at a time. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, side="right")) - 1)
        yield data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Find the words of one slice; ``lower`` first lower-cases A-Z.

    ``word_bytes`` may also number several kinds of word bytes from 1; a word then
    ends where the kind changes.
    """
    if lower:
        data = _LOWER[data]
    kind = word_bytes[data]
    inside = kind > 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= kind[1:] != kind[:-1]
    closes[:-1] &= kind[1:] != kind[:-1]
    full = offsets[1:] > offsets[:-1]  # neighbouring texts touch, so words also end at text borders
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    start = np.flatnonzero(opens)
    return Words(data, offsets, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def words_of(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[Words]:
    """The words of a column, one slice of texts after another."""
    for data, offsets in text_slices(texts):
        yield split_words(data, offsets, word_bytes, lower)
