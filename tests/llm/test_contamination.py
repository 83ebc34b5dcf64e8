import hashlib
import random
import re
import resource

import pyarrow as pa
from pyspark.sql import functions as F

from gatewise.llm import contamination, queries
from gatewise.llm.contamination import covered_words, with_benchmark_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    """Words hit and items found by comparing every window with every place."""
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        k = min(13, len(w))
        for j in range(len(w) - k + 1 if w else 0):
            for i in range(len(doc) - k + 1):
                if doc[i:i + k] == w[j:j + k]:
                    hit |= set(range(i, i + k))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def made_up(spark):
    rng = random.Random(3)
    vocabulary = ["aa", "Bb", "c7", "été", "dd"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 13, 14, 30]))) for i in range(12)]
    items += [(50, "solo"), (51, None), (52, " .,- "), (1, "same id, other words"), (53, "aa " * 20)]
    docs = [(i, ", ".join([text(rng.randint(0, 40)), rng.choice(items)[1] or "", text(rng.randint(0, 9))]))
            for i in range(150)]
    docs += [(200, None), (201, ""), (202, "solo"), (203, "aa " * 50), (204, "aa " * 12), (205, "x aa"), (205, "x aa"),
             (206, items[4][1] + " solo")]
    return spark.createDataFrame(docs, "doc_id long, text string").repartition(4), items


def check(docs, items, bench):
    got = with_benchmark_matches(docs, bench).select("text", "found.*", covered_words(F.col("found.matches")).alias("hit")).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.n_words, r.hit, sorted(r["items"])) == brute(r.text, items), r.text
        assert all(m.start + m.words <= r.n_words for m in r.matches)


def test_windows_match_brute_force(spark, monkeypatch):
    docs, items = made_up(spark)
    bench = spark.createDataFrame(items, "item_id long, text string")
    check(docs, items, bench)
    monkeypatch.setattr(contamination, "PASS_BYTES", 300)  # the same benchmark in several passes
    check(docs, items, bench)


def test_repetitive_texts_take_memory_in_proportion_to_their_length():
    """Made-up texts of one word, where every window of the item stands at every place."""
    text, item = pa.array(["aa " * 350_000, "b", "aa " * 12 + "b"]), "aa " * 1000
    tests = contamination.TestWindows.of(["1", "2"], [item, item + "b"], 13)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = [contamination._shard_matches(w, tests) for w in contamination.words_of(text, contamination.LOWER_ALNUM)]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1 << 20  # kilobytes
    assert [tuple(map(list, f)) for f in found] == [([0], [0], [350_000], [0, 0], [0, 1]), ([1], [0], [13], [1], [1])]


def test_query_digests_items_and_judges_by_share(spark, odd_dir):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.benchmark_overlap(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in [r for r in rows if r.n_hit][:20] + [r for r in rows if not r.n_hit][:20]:
        n_words, n_hit, found = brute(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_odd_rows_and_empty_tables(spark, odd_docs, crowded, no_docs):
    bench = no_docs.select(F.col("doc_id").alias("item_id"), "text")
    assert with_benchmark_matches(odd_docs, bench).filter(F.size("found.matches") > 0).count() == 0
    items = odd_docs.filter("doc_id > 20").select(F.col("doc_id").alias("item_id"), "text")
    assert with_benchmark_matches(crowded, items).count() == crowded.count()
    assert with_benchmark_matches(no_docs, items).count() == 0
