import re

import xxhash
from pyspark.sql import functions as F

from gatewise.llm.components import connected_components
from gatewise.llm.simhash import keep_one_per_group, linked_fingerprints, near_duplicates


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    """Component of each node by following all links."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_groups_match_brute_force(odd_docs):
    texts = odd_docs.collect()
    prints = {r.text: simhash(r.text) for r in texts}
    root = roots(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for r in texts:
        if r.doc_id is not None:
            key = root[prints[r.text]]
            least[key] = min(least.get(key, r.doc_id), r.doc_id)
    want = sorted((str(r.doc_id), prints[r.text], least.get(root[prints[r.text]])) for r in texts)
    got = sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in near_duplicates(odd_docs).collect())
    assert str(got) == str(want)


def test_links_within_each_distance(spark):
    base = 0x0123456789ABCDEF
    values = [base, base ^ 1, base ^ 7, base ^ (7 << 40), base ^ (1 | 3 << 50), base ^ 15, base ^ (3 | 3 << 60), 0, -1]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    got = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_one_row_of_each_group_stays(odd_docs, crowded, no_docs):
    groups = near_duplicates(odd_docs).select("component_id").distinct().count()
    for docs in (odd_docs, crowded):
        kept = keep_one_per_group(docs)
        assert kept.columns == docs.columns and kept.count() == groups
    assert keep_one_per_group(no_docs).count() == 0 and near_duplicates(no_docs).count() == 0
    assert near_duplicates(crowded).count() == crowded.count()


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(500, i) for i in range(501, 540)] + [(7, 9), (9, 8), (8, 7), (3, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}, 7: 7, 8: 7, 9: 7}
    assert len(got) == len(want) and {r.node: r.component for r in got} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).filter(F.lit(True)).count() == 0
