"""Token counts under a unigram language model, without keeping the tokens."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.llm.words import words_of

WORD_START = "▁"
REMEMBERED_WORDS = 2_000_000


@dataclass
class UnigramModel:
    """Log-probabilities of pieces. A character without a piece costs ``unknown`` and one token per UTF-8 byte."""

    pieces: dict[str, float]
    unknown: float
    longest: int

    @classmethod
    def from_ranks(cls, pieces: list[str]) -> UnigramModel:
        """A vocabulary in order of frequency, with probabilities in proportion to 1 / rank (Zipf's law)."""
        total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
        scores = {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}
        return cls(scores, min(scores.values(), default=0.0) - 10, max(map(len, pieces), default=0))

    @classmethod
    def from_file(cls, path: str) -> UnigramModel:
        """The ordinary pieces of a SentencePiece model file, which lists them by frequency."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ordinary = [i for i in range(model.get_piece_size())
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls.from_ranks([model.id_to_piece(i) for i in ordinary])


def count_tokens(words: list[str], model: UnigramModel) -> list[int]:
    """Tokens in the likeliest segmentation of each of the distinct ``words``, which must be sorted.

    Sorted words visit the nodes of their trie depth first. The path to the
    current node holds its forward scores, so a prefix that many words share is
    scored once, and each word's count is read off where it ends.
    """
    score, tokens, before, counts = [0.0], [0], "", []
    get, longest = model.pieces.get, model.longest
    for word in words:
        depth, most = 0, min(len(word), len(before))
        while depth < most and word[depth] == before[depth]:
            depth += 1
        del score[depth + 1:], tokens[depth + 1:]
        for end in range(depth + 1, len(word) + 1):
            best, count = score[end - 1] + model.unknown, -1
            for start in range(max(end - longest, 0), end):
                piece = get(word[start:end])
                if piece is not None and score[start] + piece > best:
                    best, count = score[start] + piece, tokens[start] + 1
            score.append(best)
            tokens.append(count if count >= 0 else tokens[end - 1] + len(word[end - 1].encode("utf-8", "replace")))
        counts.append(tokens[len(word)])
        before = word
    return counts


def token_counts(docs: DataFrame, model: UnigramModel, text_col: str = "text") -> Column:
    """A struct (``n_words``, ``n_tokens``) for each text of ``docs``.

    Texts split into pre-tokens at ASCII white space, each opened by the
    word-start mark. Null and empty texts have none. A task scores each distinct
    pre-token once and remembers a bounded number of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, known_counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for texts in batches:
            n_words, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for words in words_of(texts):
                distinct, first, of_word = np.unique(words.hashes(), return_index=True, return_inverse=True)
                new = ~np.isin(distinct, known, assume_unique=True)
                data, at = words.data.tobytes(), first[new]
                spelled = [WORD_START + data[i:j].decode("utf-8", "replace")
                           for i, j in zip(words.start[at].tolist(), words.end[at].tolist())]
                order = sorted(range(len(spelled)), key=spelled.__getitem__)
                counts = np.zeros(len(spelled), np.int64)
                counts[order] = count_tokens([spelled[i] for i in order], shared.value)
                if len(known) > REMEMBERED_WORDS:  # keep only what this slice needs
                    still = np.isin(known, distinct, assume_unique=True)
                    known, known_counts = known[still], known_counts[still]
                known, known_counts = np.r_[known, distinct[new]], np.r_[known_counts, counts]
                order = np.argsort(known)
                known, known_counts = known[order], known_counts[order]
                per_word = known_counts[np.searchsorted(known, distinct)][of_word]
                total = np.concatenate([[0], np.cumsum(per_word)])
                n_words.append(words.counts())
                n_tokens.append(total[words.first[1:]] - total[words.first[:-1]])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_tokens))],
                                             names=["n_words", "n_tokens"])

    return count(F.col(text_col))
