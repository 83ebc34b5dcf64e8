import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatewise.llm import queries, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """The same counts word by word."""
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return dict(n_words=len(words), word_chars=sum(map(len, words)), n_symbols=len(re.findall(r"[#*$%&|<>]", text)),
                n_dup_lines=len(lines) - len(set(lines)), n_repeat_words=len(inside),
                n_letter_words=sum(any(c.isalpha() for c in w) for w in words), n_lines=len(lines))


@pytest.fixture(scope="module")
def odd_texts(odd_docs):
    # Made-up texts: repeated windows that touch and overlap, lines that differ in spaces, odd spaces and symbols.
    texts = ["a b c a b c a b c", "a b c d a b c x b c d", "a a a a", "a a", "x\n x\nx\n\n\nx\r\nx", "\x0b\x0c \x1f z", "<b> & | #1",
             "one\x00two é ü \U0001f600 ok", "q " * 40_000 + "end", "7" * 50_000, "line\n" * 3_000]
    return odd_docs.union(odd_docs.sparkSession.createDataFrame([(500 + i, t, "en", "a", 0) for i, t in enumerate(texts)],
                                                                 odd_docs.schema))


def test_counts_equal_plain_python(odd_texts):
    rows = odd_texts.select("text", quality_rules.text_statistics("text").alias("s")).select("text", "s.*").collect()
    for r in rows:
        want = plain_counts(r.text)
        assert {k: r[k] for k in want} == want, (r.text or "")[:80]


def test_reliability_equals_plain_expectation_maximisation(spark):
    import math
    rules = list(quality_rules.RULES)
    votes = [((1, 1, 1, 1, 1, 1, 1), 700), ((-1, 1, -1, 1, 0, 1, 1), 90), ((1, -1, 1, 1, 1, -1, 1), 60),
             ((1, 1, 1, 0, 1, 1, 1), 80), ((0, 1, 1, -1, -1, 1, 1), 50), ((1, 1, 1, 1, 1, 1, -1), 5), ((0,) * 7, 15)]
    cells = [[0] + [1 + 2 * i + (x > 0) for i, x in enumerate(v) if x] for v, _ in votes]
    patterns = spark.createDataFrame([(c, n) for c, (_, n) in zip(cells, votes)], "cells array<int>, n long")
    weights = quality_rules.learn_reliability(patterns, tolerance=0, most_rounds=30)
    good = [1 / (1 + math.exp(4 * v.count(-1) - 2)) for v, _ in votes]
    for _ in range(30):
        n_good = sum(g * n for g, (_, n) in zip(good, votes))
        n_bad = sum(n for _, n in votes) - n_good
        w = {}
        for i, rule in enumerate(rules):
            for vote in (-1, 1):
                a = sum(g * n for g, (v, n) in zip(good, votes) if v[i] == vote)
                b = sum((1 - g) * n for g, (v, n) in zip(good, votes) if v[i] == vote)
                x = math.log((a + 1) / (n_good + 2) / ((b + 1) / (n_bad + 2)))
                w[rule, vote] = max(x, 0) if vote > 0 else min(x, 0)
        p = math.log((n_good + 1) / (n_bad + 1))
        good = [1 / (1 + math.exp(-p - sum(w.get((r, x), 0) for r, x in zip(rules, v)))) for v, _ in votes]
    assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(weights, [p, *w.values()], strict=True))


def test_empty_table_extra_columns_and_clean_texts(spark, crowded, no_docs):
    assert quality_rules.quality_by_rules(no_docs).count() == 0
    assert quality_rules.quality_by_rules(crowded).count() == crowded.count()
    # Made-up prose without any fault: nothing may be thrown out just because it is unlike the rest.
    clean = spark.createDataFrame([(i, " ".join(f"Word{i}x{k} plain" for k in range(60 + i)), "en", "a", 0)
                                   for i in range(40)], no_docs.schema)
    assert quality_rules.quality_by_rules(clean).filter("quality < 0.5").count() == 0


def test_query_agrees_with_labels_it_never_saw(spark, data_root):
    base = str(data_root / "sf0.01")
    rows = queries.quality_rules(spark, base)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = rows.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id", "left").collect()
    assert len(got) == len(docs)
    for r in got[:200]:
        want = plain_counts(docs[r.doc_id])
        assert all(r[k] == want[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
    judged = [r for r in got if r.quality is not None and not r.base_failed and r[-2] is not None]
    assert judged and sum(r.kept == bool(r[-2]) for r in judged) >= 0.98 * len(judged)
