import random
import re

from tokenizers import Tokenizer, models

from gatewise.llm import token_counts as tc


def model():
    rng = random.Random(4)
    pieces = ["▁", *"abcd", "é", "ab", "▁a", "▁ab", "abc", "bcd", "dd", "cab", "▁dd", "éa", "aaaa"]
    rng.shuffle(pieces)
    return tc.UnigramModel.from_ranks(pieces)


def test_counts_match_a_library_segmentation():
    unigram = model()
    vocabulary = [("<unk>", 0.0), *unigram.pieces.items()]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=False))
    rng = random.Random(9)
    words = sorted({"▁" + "".join(rng.choice("abcdé") for _ in range(rng.randint(0, 12))) for _ in range(3000)})
    assert tc.count_tokens(words, unigram) == [len(library.encode(w).ids) for w in words]


def test_unknown_characters_count_their_bytes():
    assert tc.count_tokens(["▁aé", "▁中"], tc.UnigramModel.from_ranks(["▁", "a"])) == [4, 4]


def test_texts(odd_docs, crowded, no_docs, monkeypatch):
    unigram = model()
    monkeypatch.setattr(tc, "REMEMBERED_WORDS", 3)
    for r in crowded.select("text", tc.token_counts(crowded, unigram).alias("n")).collect():
        words = ["▁" + w for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")]
        assert r.n.n_words == len(words)
        distinct = sorted(set(words))
        count = dict(zip(distinct, tc.count_tokens(distinct, unigram)))
        assert r.n.n_tokens == sum(count[w] for w in words)
    assert no_docs.select(tc.token_counts(no_docs, unigram)).count() == 0
