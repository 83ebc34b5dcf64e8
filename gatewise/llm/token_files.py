"""Token ids of texts as Parquet files that training jobs can read selectively.

One row per document, in ascending id order or an order of choice: its id, its position in the whole
corpus, its number of tokens and the list of token ids. Small row groups with
page indexes let a reader fetch a range of documents, or only the counts,
without touching the rest of a file.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewise.functions.ordering import running_totals
from gatewise.llm.words import NOT_SPACE, Words, byte_set, split_words, text_slices

END_ID = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
REMEMBERED_PIECES = 1_500_000

# Made-up texts on which a tokenizer must agree with the encoding by pieces.
_PROBES = ["The cat's Hat, e.g. 3.14!  (see Fig. 2)\nline\ttab  end", "don't  stop... été, İz. A|b", " lead", "trail ", "x"]

_CLOSING = byte_set(b".,;:!?$%&*#|")
_ALNUM = byte_set(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs between ASCII white space, with closing punctuation after a letter or digit as a piece of its own."""
    # Marked-up special tokens only count as written, so texts that may hold them keep their capitals.
    words = split_words(data, offsets, NOT_SPACE, lower=b"<|" not in data.tobytes())
    if not len(words.start):
        return words
    data = words.data
    core = np.maximum.accumulate(np.where(_CLOSING[data], -1, np.arange(len(data))))[words.end - 1] + 1
    last, before = data[np.maximum(core - 1, 0)], data[np.maximum(core - 2, 0)]
    latin = (before >= 0xC3) & (before <= 0xC9) & (last >= 0x80) & ~((before == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    latin &= (before != 0xC4) | (last != 0xB0)  # a lower-cased capital I with a dot ends in a combining mark
    split = (core > words.start) & (core < words.end) & (_ALNUM[last] | latin)
    place = np.concatenate([[0], np.cumsum(1 + split)])  # of each word among the pieces
    start, end = np.zeros(place[-1], np.int64), np.zeros(place[-1], np.int64)
    start[place[:-1]], end[place[1:] - 1] = words.start, words.end
    end[place[:-1][split]] = start[place[:-1][split] + 1] = core[split]
    return Words(data, words.offsets, start, end, place[words.first])


class PieceEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering the ids of each piece.

    Such a tokenizer joins nothing across white space, nor letters with
    punctuation, so the ids of a text are those of its pieces in order, and the
    library sees each distinct piece once. A tokenizer of another kind gets whole
    texts; a few probes tell which it is.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(names.values()) + 1, dtype=bool)
        self.ends_word[[i for name, i in names.items() if suffix and name.endswith(suffix)]] = True
        self._forget()
        self.by_pieces = True
        probes = [np.frombuffer(text.encode(), np.uint8) for text in _PROBES]
        self.by_pieces = all(np.array_equal(self.encode(data, np.array([0, len(data)]))[0], self._whole(data)) for data in probes)
        self._forget()

    def _whole(self, data: np.ndarray) -> np.ndarray:
        """Ids of one text, straight from the library."""
        return np.array([*self.tokenizer.encode(data.tobytes().decode(), add_special_tokens=False).ids, END_ID], dtype=np.int32)

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of pieces; their ids are ids[begin:begin + length]
        self.begin, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encode_each(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece. Plain words go through the tokenizer together and are told apart by their last tokens."""
        encode = lambda text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)
        plain = [i for i, piece in enumerate(pieces) if piece.isalpha()]
        together = encode(" ".join([pieces[i] for i in plain]))
        ends = np.flatnonzero(self.ends_word[together]) + 1
        out: list = [None] * len(pieces)
        if len(ends) == len(plain):
            for i, begin, end in zip(plain, [0, *ends.tolist()], ends.tolist()):
                out[i] = together[begin:end]
        return [encode(piece) if ids is None else ids for piece, ids in zip(pieces, out)]

    def _learn(self, pieces: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        text = pieces.data.tobytes()
        new = self._encode_each([text[i:j].decode("utf-8", "replace")
                                 for i, j in zip(pieces.start[first].tolist(), pieces.end[first].tolist())])
        length = np.array([len(ids) for ids in new], dtype=np.int64)
        begin = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, *new])
        known = np.r_[self.known, hashes]
        order = np.argsort(known, kind="stable")
        self.known, self.begin, self.length = known[order], np.r_[self.begin, begin][order], np.r_[self.length, length][order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of one slice of texts, each text closed by the end id, and the offsets of the texts."""
        if not self.by_pieces:
            texts = [self._whole(data[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
            return np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        pieces = _pieces(data, offsets)
        distinct, first, of_piece = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            self._learn(pieces, distinct[new], first[new])
        entry = np.searchsorted(self.known, distinct)[of_piece]
        length = self.length[entry]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.begin[entry] - total[:-1], length) + np.arange(total[-1])]
        ends = total[pieces.first]
        return np.insert(ids, ends[1:], END_ID), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def token_ids(text: str | Column, definition: Broadcast) -> Column:
    """Token ids of a text column, closed by the end id. Null is an empty text."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition.value)
        for texts in batches:
            for data, offsets in text_slices(texts):  # each slice leaves at once, so no batch of ids piles up
                ids, offsets = encoder.encode(data, offsets)
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    return encode(text)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id",
                      text_col: str = "text", order: Column | None = None) -> None:
    """Write the token ids of every document to a new folder of Parquet files, in ascending order of ``order`` or the id.

    Columns: ``doc_id``, ``row`` (ascending over all files), ``n_tokens`` with
    the end id, and ``ids``. Ids are dictionary-encoded; counts and row numbers
    delta-encoded. Other columns are ignored. Rows without an id (or an
    ``order``, if given) come last, rows with equal ones side by side; null and empty texts hold only the end id.
    """
    spark = docs.sparkSession
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    # The texts are dealt out before they are encoded, so finding the ranges doesn't encode anything.
    key = F.asc_nulls_last("doc_id" if order is None else "order")
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                          *([] if order is None else [order.alias("order")])) \
        .repartitionByRange(key).sortWithinPartitions(key)
    encoded = ordered.select("doc_id", F.monotonically_increasing_id().alias("row"),
                             token_ids("text", definition).alias("ids"))
    options = {"parquet.writer.version": "v2", "parquet.block.size": ROW_GROUP_BYTES,
               "parquet.page.row.count.limit": PAGE_ROWS, "parquet.enable.dictionary": "false",
               "parquet.enable.dictionary#ids.list.element": "true"}
    encoded.select("doc_id", "row", F.size("ids").cast("long").alias("n_tokens"), "ids") \
        .write.options(**options).parquet(path)


@F.arrow_udf(T.LongType())
def ids_crc32(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    for ids in batches:
        offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
        yield pa.array([zlib.crc32(flat[i:j]) for i, j in zip(offsets[:-1], offsets[1:])], pa.int64())


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the files under ``path``.

    ``start`` counts the ids of all documents before it. Every file part keeps
    its own running count, so no task sees more than one part of the corpus.
    """
    part = F.shiftright("row", 33).alias("part")  # the upper bits of a row number name the writing task
    files = spark.read.parquet(path).select("doc_id", "row", part, "n_tokens", ids_crc32("ids").alias("ids_crc32"))
    return running_totals(files, [], "part", ["row"], ["n_tokens"]) \
        .select("doc_id", (F.col("cum_n_tokens") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
