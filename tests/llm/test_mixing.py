import re
from collections import Counter, defaultdict

from gatewise.llm.mixing import curriculum_mix, training_order


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets(sizes):
    """Share all words by weight, cap at three times the source, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(3 * sizes[s] for s in full)
        level = left / max(sum(weight[s] for s in free), 1)
        over = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= over


def test_targets_and_words_taken(odd_docs):
    rows = odd_docs.collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += n_words(r.text)
    want = targets(sizes)
    source = {r.doc_id: r.source for r in rows}
    got = curriculum_mix(odd_docs).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6
        assert r.taken <= 3 * r["size"] and all(0 <= x.position <= 1 for x in r.reads)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    firsts = [r.reads[0].position for r in got if r.reads]
    assert firsts == sorted(firsts)
    assert sorted(map(str, got)) == sorted(map(str, curriculum_mix(odd_docs.repartition(5)).collect()))


def test_words_follow_the_changing_weight(spark):
    docs = spark.createDataFrame([(i, "w " * 10, None, "abc"[i % 3], 0) for i in range(3000)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    early = defaultdict(int)
    total = defaultdict(int)
    source = {i: "abc"[i % 3] for i in range(3000)}
    for r in curriculum_mix(docs).collect():
        for x in r.reads:
            total[source[r.doc_id]] += x.words
            early[source[r.doc_id]] += x.words * (x.position < 0.5)
    # The integral of the weight 1 + slope (2t - 1) up to one half is (1 - slope / 2) / 2.
    for s, slope in zip("abc", (-0.5, 0.0, 0.5)):
        assert abs(early[s] / total[s] - (1 - slope / 2) / 2) < 0.01


def test_training_rows_are_whole_documents(odd_docs, crowded, no_docs):
    plan = curriculum_mix(odd_docs).collect()
    want = Counter()
    for r in plan:
        want[r.doc_id] += len(r.reads)
    assert any(x.words < r["size"] for r in plan for x in r.reads)  # some targets end inside a document
    originals = {tuple(r) for r in odd_docs.collect()}
    for docs in (odd_docs, crowded):
        rows = training_order(docs)
        assert rows.columns == docs.columns
        rows = rows.collect()
        assert Counter(r.doc_id for r in rows) == +want
        assert all(tuple(r)[:5] in originals for r in rows)
    assert curriculum_mix(no_docs).count() == 0 and training_order(no_docs).count() == 0
