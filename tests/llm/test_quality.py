import numpy as np
from pyspark.sql import functions as F

from gatewise.llm.quality import fit_classifier, learn_quality, learn_word_vectors, quality_score, text_vectors


def test_held_out_accuracy(spark, data_root):
    base = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(str(base / f"{t}.parquet")) for t in ("documents", "labels"))
    rows = docs.withColumn("vector", text_vectors(docs, learn_word_vectors(docs))).join(labels, "doc_id")
    held = F.col("doc_id") % 5 == 0
    model = learn_quality(rows.filter(~held))
    found = rows.filter(held).select("quality", quality_score(rows, model).alias("score")).toPandas()
    ranks = found.score.rank()
    good = found.quality == 1
    auc = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.97
    sure = found[found.score > 0.9]
    assert abs(sure.quality.mean() - sure.score.mean()) < 0.03  # probabilities mean what they say


def test_word_vectors_do_not_depend_on_partitions(odd_docs):
    a, b = learn_word_vectors(odd_docs), learn_word_vectors(odd_docs.repartition(7))
    assert np.allclose(a, b, atol=1e-5) and a.any()


def test_odd_rows_and_empty_tables(odd_docs, crowded, no_docs):
    words = learn_word_vectors(no_docs)
    assert not words.any()
    words = learn_word_vectors(odd_docs)
    rows = crowded.withColumn("vector", text_vectors(crowded, words))
    model = learn_quality(rows.withColumn("quality", (F.length("text") > 300).cast("int")))
    scores = [r[0] for r in rows.select(quality_score(rows, model)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_nothing_to_tell_apart():
    assert np.allclose(fit_classifier(np.zeros((0, 65)), np.zeros(0)).probability(np.ones((2, 65))), 0.5)
    assert (fit_classifier(np.ones((50, 65)), np.ones(50)).probability(np.ones((2, 65))) > 0.9).all()
