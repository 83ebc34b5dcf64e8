import re
from collections import Counter

from gatewise.llm.passages import remove_repeats


def brute(texts, window):
    """Compare every window with every other by its words."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def check(docs, window):
    rows = docs.select("doc_id", "text").collect()
    want = [(r.doc_id, *b) for r, b in zip(rows, brute([r.text for r in rows], window))]
    assert sorted(map(str, (tuple(r) for r in remove_repeats(docs, window=window).collect()))) == sorted(map(str, want))


def test_matches_brute_force(odd_docs, crowded, no_docs):
    check(odd_docs, 35)
    check(crowded, 5)
    assert remove_repeats(no_docs).count() == 0


def test_stored_documents(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        check(spark.read.parquet(f"{base}/documents.parquet"), 35)
