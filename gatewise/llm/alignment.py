"""Alignment of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes. Tokens are linked where
their bytes overlap, and the places where a token of either side ends cut the
text into groups. Everything runs on Arrow arrays: lists of ids are flattened,
running byte lengths give each token its end, and a join on (document, end)
brings the two sides together.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewise.llm.words import text_slices
from gatewise.session import stored

BLOCK_BYTES = 12 << 20  # texts whose distinct pieces are encoded together, and whose links are scored together
SLICE_BYTES = 1 << 20  # texts that are aligned together
_CHUNK_BYTES = 1 << 12
_SPACE_MARK = "▁"
LINKED = ("id {id}, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "links array<struct<a: int, b: int, n: int>>")


def _strings(offsets: np.ndarray, data: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def _buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets, from 0 on, and bytes of a column without nulls."""
    data, offsets = next(text_slices(texts, 1 << 62), (np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    return offsets, data


def _ends_visibly(data: np.ndarray) -> np.ndarray:
    """For each byte, whether it surely ends a visible character: one of ASCII or of the two-byte letters."""
    two = np.zeros(len(data), dtype=bool)
    two[1:] = (data[:-1] >= 0xC3) & (data[:-1] < 0xE0) & (data[1:] >= 0x80)
    return ((data > 0x20) & (data < 0x7F)) | two


class Encoder:
    """One tokenizer: how it encodes a list of texts, and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]):
        self.encode, self.token_bytes = encode, pa.array(token_bytes, pa.binary())
        self.lengths = pc.binary_length(self.token_bytes).cast(pa.int64())

    def tokens(self, pieces: pa.LargeStringArray, alone: bool = False) -> pa.ListArray:
        """Ids of each piece; null where the tokens don't give back its bytes.

        Pieces begin with a space. No token reaches from a visible character
        into the space after it, so neighbouring pieces can be encoded together.
        """
        offsets, data = _buffers(pieces)
        opens = np.ones(len(pieces), dtype=bool)
        if not alone:
            opens[1:] = ~_ends_visibly(data)[offsets[1:-1] - 1] | (np.diff(offsets[:-1] // _CHUNK_BYTES) > 0)
        borders = np.append(np.flatnonzero(opens), len(pieces))
        chunks = _strings(offsets[borders], data)
        found = self.encode(chunks.to_pylist())
        ids = pa.array(np.fromiter(chain.from_iterable(found), np.int32), pa.int32())
        text = self.token_bytes.take(ids)
        ends = np.frombuffer(text.buffers()[1], np.int32)[:len(ids) + 1]
        counts = np.cumsum([0, *map(len, found)])
        again = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chunks), [
            None, pa.py_buffer(ends[counts].astype(np.int64)), text.buffers()[2]])
        same = pc.equal(again, chunks.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        if alone:
            return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), ids, mask=pa.array(~same))
        cuts = np.searchsorted(ends, offsets) if same.all() else None
        if cuts is None or not np.array_equal(ends[cuts], offsets):
            return self.tokens(pieces, alone=True)
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), ids)


def byte_level_encoder(definition: str) -> Encoder:
    """A byte-level tokenizer of the ``tokenizers`` library; special tokens in texts are plain text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]  # written as the characters from 256 on
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    entries = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
    return Encoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], entries)


def sentence_piece_encoder(model: bytes) -> Encoder:
    """A SentencePiece model that marks spaces, adds one in front, and falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    entries = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(_SPACE_MARK, " ").encode()
               for i, name in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]
    return Encoder(lambda texts: pieces.encode([text[1:] for text in texts], num_threads=1), entries)


@lru_cache(maxsize=1)
def _encoders(definition: str, model: bytes) -> tuple[Encoder, Encoder]:
    return byte_level_encoder(definition), sentence_piece_encoder(model)


@lru_cache(maxsize=1)
def _numbers(size: int) -> pa.Array:
    """The numbers below ``size`` as text, each followed by a comma, then by a bar, then by a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())


def _pieces(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Texts cut before each space that follows a visible character, and the first piece of each text."""
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[1:-1] = (data[1:] == 0x20) & _ends_visibly(data)[:-1]
    opens[offsets[:-1]] = True
    starts = np.flatnonzero(opens[:-1])
    return _strings(np.append(starts, len(data)), data), np.searchsorted(starts, offsets)


def _side(lists: pa.ListArray, of_piece: pa.Array, document: np.ndarray, lengths: pa.Array, name: str) -> pa.Table:
    """The tokens of some documents: id, and (document, end) as one key."""
    each = lists.take(of_piece)
    ids = each.flatten()
    owner = document[pc.list_parent_indices(each).to_numpy()]
    total = pc.cumulative_sum(lengths.take(ids)).to_numpy()
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    before = np.concatenate([[0], total])[first]  # the running sum starts anew with each document
    ends = total - np.repeat(before, np.diff(np.append(first, len(owner))))
    return pa.table({"key": (owner.astype(np.int64) << 32) | ends, name: ids})


def _align(a: pa.Table, b: pa.Table, n: int, size: int) -> pa.Table:
    """Groups and links of ``n`` documents from the tokens of both sides."""
    ends = a.join(b, "key", join_type="full outer", use_threads=False).sort_by("key").combine_chunks()
    of_a, of_b = (pc.is_valid(ends[c]).to_numpy() for c in "ab")
    document = (ends["key"].to_numpy() >> 32).astype(np.int32)
    both = of_a & of_b  # a group ends
    links = pa.table({"document": document, "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"])})
    pairs = links.group_by(["document", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("document")
    # A group is written as its ids of one side, then those of the other.
    group = np.cumsum(both) - both
    before_a, before_b = (np.concatenate([[0], np.cumsum(x)[both]]) for x in (of_a, of_b))
    text = np.zeros(len(a) + len(b), dtype=np.int64)
    text[np.arange(len(a)) + before_b[group[of_a]]] = ends["a"].drop_null().to_numpy() + size * both[of_a]
    text[np.arange(len(b)) + before_a[group[of_b] + 1]] = ends["b"].drop_null().to_numpy() + 2 * size * both[of_b]
    text = _numbers(size).take(pa.array(text))
    n_a, n_b, n_groups, n_links = (np.bincount(document[x], minlength=n) for x in (of_a, of_b, both, slice(None)))
    at = np.frombuffer(text.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    groups = pc.utf8_rtrim(_strings(at, np.frombuffer(text.buffers()[2] or b"", np.uint8)), characters=";")
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(pairs["document"].to_numpy(), np.arange(n + 1)), pa.int32()),
        pa.StructArray.from_arrays([pairs["a"].combine_chunks(), pairs["b"].combine_chunks(),
                                    pairs["count_all"].combine_chunks().cast(pa.int32())], names=["a", "b", "n"]))
    return pa.table({"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                     "groups": groups.cast(pa.string()), "links": lists})


def _linked(texts: pa.Array, encoders: tuple[Encoder, Encoder]) -> Iterator[pa.Table]:
    """Aligned tokens of one block of texts, slice by slice."""
    texts = texts.cast(pa.large_string()).fill_null("")
    # The mark for a space would come back as a space.
    plain = pc.and_(pc.not_equal(texts, ""), pc.invert(pc.match_substring(texts, _SPACE_MARK)))
    texts = pc.if_else(plain, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())), "")
    offsets, data = _buffers(texts)
    pieces, first = _pieces(offsets, data)
    distinct = pieces.dictionary_encode()
    lists = [encoder.tokens(distinct.dictionary) for encoder in encoders]
    usable = pc.and_(lists[0].is_valid(), lists[1].is_valid()).take(distinct.indices).to_numpy(zero_copy_only=False)
    failed = np.concatenate([[0], np.cumsum(~usable)])[first]
    size = max(len(encoder.lengths) for encoder in encoders)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        document = np.repeat(np.arange(j - i), np.diff(first[i:j + 1]))
        keep = (np.diff(failed[i:j + 1]) == 0)[document]
        of_piece = distinct.indices[first[i]:first[j]].filter(pa.array(keep))
        yield _align(*(_side(part, of_piece, document[keep], encoder.lengths, name)
                       for part, encoder, name in zip(lists, encoders, "ab")), j - i, size)
        i = j


def link_tokens(docs: DataFrame, byte_level_json: str, sentence_piece_model: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and of a SentencePiece model (b) in every text.

    Both sides see each text with one space in front. One row per row of
    ``docs``: ``id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, the
    ids as ``a1,a2|b1;a3|b2,b3``; ``links``, its distinct linked pairs with
    how often each occurs; and ``block``, which ``score_links`` uses. A text that
    is null, empty or not given back byte by byte by both sides has no tokens:
    zeros, an empty string and no links. Other columns are ignored, repeated
    rows are aligned each on its own, and an empty table gives no rows.
    """
    spark = docs.sparkSession.sparkContext
    with open(byte_level_json, encoding="utf-8") as f, open(sentence_piece_model, "rb") as g:
        files = spark.broadcast((f.read(), g.read()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            i = 0
            while i < len(batch):
                j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + BLOCK_BYTES, side="right")))
                for part in _linked(batch["text"].slice(i, j - i), _encoders(*files.value)):
                    rows = part.add_column(0, "block", pa.array(np.full(len(part), block)))
                    yield from rows.add_column(0, "id", batch["id"].slice(i, len(part))).combine_chunks().to_batches()
                    i += len(part)
                block += 1

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(link, LINKED.format(id=rows.schema["id"].dataType.simpleString()))


def _pairs_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each block hold a pair of linked ids."""
    for batch in batches:
        pairs = batch["links"].flatten()
        block = batch["block"].take(pc.list_parent_indices(batch["links"]))
        table = pa.table({"block": block, "a": pairs.field("a"), "b": pairs.field("b")})
        yield from table.group_by(["block", "a", "b"]).aggregate([([], "count_all")]) \
            .rename_columns(["block", "a", "b", "documents"]).combine_chunks().to_batches()


def count_links(linked: DataFrame) -> DataFrame:
    """(a, b, documents, is_best): in how many documents two ids are linked, and whether no other b has more for this a."""
    counts = linked.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(best, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def score_links(linked: DataFrame) -> DataFrame:
    """Add to rows of ``link_tokens`` how common their links are in the whole table.

    ``n_best`` counts the links whose pair no other pair of the same a exceeds
    in documents, ties included; ``count_sum`` adds up the documents of each
    link's pair. Every block of documents asks for each of its pairs once, so
    common pairs don't multiply with the documents. ``linked`` should be stored,
    as it is read twice.
    """
    columns = [c for c in linked.columns if c not in ("block", "links")]
    asked = stored(linked.select("block", "links").mapInArrow(_pairs_by_block, "block long, a int, b int, documents long"),
                   "linked-pairs")
    known = asked.select("block", "a", "b").distinct().join(count_links(asked), ["a", "b"])

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        pair = lambda t: (t["a"].cast(pa.int64()).to_numpy() << 32) | t["b"].to_numpy()
        links = rows["links"].combine_chunks()
        found = pa.Table.from_struct_array(links.flatten())
        keys = pair(known)
        order = np.argsort(keys)
        at = order[np.searchsorted(keys, pair(found), sorter=order)]
        times, row = found["n"].to_numpy().astype(np.int64), pc.list_parent_indices(links).to_numpy()
        table = pa.table({"row": row, "n_best": times * known["is_best"].to_numpy()[at],
                          "count_sum": times * known["documents"].to_numpy()[at]})
        sums = table.group_by("row").aggregate([("n_best", "sum"), ("count_sum", "sum")])
        out = np.zeros((2, len(rows)), dtype=np.int64)
        out[:, sums["row"].to_numpy()] = sums["n_best_sum"].to_numpy(), sums["count_sum_sum"].to_numpy()
        return rows.select(columns).append_column("n_best", pa.array(out[0])).append_column("count_sum", pa.array(out[1]))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in linked.select(columns).schema)
    return linked.groupBy("block").cogroup(known.groupBy("block")) \
        .applyInArrow(score, f"{fields}, n_best long, count_sum long")
