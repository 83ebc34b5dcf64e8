import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gatewise.llm import alignment, queries

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made-up texts with marks of special tokens, odd spaces, both kinds of broken-down characters and the space mark itself.
ODD = ["", " ", "a", " a  b ", "tab\tand\nline ", "<|endoftext|> <s> it's 're", "nbsp  x y", "mark ▁ here",
       "\x00 zero", "日本 語 x", "é à \U0001f600 ok", "a" * 5000, "ab " * 3000, "İstanbul'da ,. !!  "]


def by_library(texts):
    """The same numbers token by token, from the libraries' own answers on whole texts."""
    tokenizer, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    sides = alignment._encoders(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    size = [[len(x) for x in side.token_bytes.to_pylist()] for side in sides]
    value = [side.token_bytes.to_pylist() for side in sides]
    out, links = {}, {}
    for key, text in texts.items():
        ids = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        if not text or any(b"".join(v[i] for i in x) != (" " + text).encode() for v, x in zip(value, ids)):
            out[key], links[key] = [0, 0, 0, 0, ""], Counter()
            continue
        ends = [list(accumulate(s[i] for i in x)) for s, x in zip(size, ids)]
        groups, begin = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for i, e in zip(x, es) if begin < e <= end) for x, es in zip(ids, ends)))
            begin = end
        starts = [[0, *e[:-1]] for e in ends]
        links[key] = Counter((a, b) for a, s, e in zip(ids[0], starts[0], ends[0])
                             for b, t, f in zip(ids[1], starts[1], ends[1]) if max(s, t) < min(e, f))
        out[key] = [len(ids[0]), len(ids[1]), len(groups), sum(links[key].values()), ";".join(groups)]
    documents = Counter(pair for x in links.values() for pair in x)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    for key, x in links.items():
        out[key] += [sum(n for p, n in x.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in x.items())]
    return out


@pytest.fixture(scope="module")
def odd_texts(spark, odd_docs):
    made = spark.createDataFrame([(1000 + i, text, "en", "a", 0) for i, text in enumerate(ODD)], odd_docs.schema)
    return odd_docs.filter("text is null or length(text) < 2000").union(made)


def test_alignment_equals_the_libraries_token_by_token(odd_texts):
    linked = alignment.link_tokens(odd_texts.withColumn("doc_id", odd_texts.doc_id.cast("string")), *FILES)
    rows = alignment.score_links(linked).collect()
    texts = {i: (r.doc_id, r.text) for i, r in enumerate(odd_texts.collect())}
    want = by_library({i: text for i, (_, text) in texts.items()})
    key = lambda values: tuple(map(str, values))
    assert sorted(key([r.id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum]) for r in rows) \
        == sorted(key([texts[i][0], *x]) for i, x in want.items())
    assert {r.n_a for r in rows if r.id == str(1000 + ODD.index("mark ▁ here"))} == {0}


def test_small_slices_and_blocks_change_nothing(odd_texts, monkeypatch):
    import pyarrow as pa
    texts = pa.array([r.text for r in odd_texts.collect()])
    encoders = alignment._encoders(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    aligned = lambda: [{**row, "links": sorted(map(str, row["links"]))}
                       for part in alignment._linked(texts, encoders) for row in part.to_pylist()]
    whole = aligned()
    monkeypatch.setattr(alignment, "SLICE_BYTES", 50)
    monkeypatch.setattr(alignment, "_CHUNK_BYTES", 7)
    assert aligned() == whole


def test_no_rows_and_names_that_clash(crowded, no_docs):
    assert alignment.score_links(alignment.link_tokens(no_docs, *FILES)).count() == 0
    assert alignment.link_tokens(crowded, *FILES).count() == crowded.count()


def test_query_digests_the_groups(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    want = by_library({i: t for i, t in texts.items() if t and len(t) < 500})
    got = {r.doc_id: r for r in queries.tokenizer_alignment(spark, odd_dir).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, n_groups, n_links, groups, *_) in want.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, n_links)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
