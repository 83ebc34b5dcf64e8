from pyspark.sql import functions as F

from gatewise.llm.language import language_of, learn_languages


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    held = F.col("doc_id") % 5 == 0
    model = learn_languages(docs.filter(~held))
    found = docs.filter(held).select("lang", language_of(docs, model).alias("found"))
    assert found.filter("lang = found.lang").count() >= 0.98 * found.count()


def test_texts_without_letters_and_odd_rows(spark, odd_docs, crowded, no_docs):
    model = learn_languages(odd_docs)
    rows = crowded.select("text", language_of(crowded, model).alias("found")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.found.lang in {"en", "de", "fr"}) == lettered and (r.found.lang == "und") != lettered
        assert 0 <= r.found.score <= 1
    assert no_docs.select(language_of(no_docs, model)).count() == 0


def test_nothing_to_learn_from(odd_docs, no_docs):
    model = learn_languages(no_docs)
    assert {r[0].lang for r in odd_docs.select(language_of(odd_docs, model)).collect()} == {"und"}


def test_scores_equal_plain_naive_bayes(odd_docs):
    """Each n-gram's log-probability, added up one by one."""
    import math

    import numpy as np

    from gatewise.llm import language
    model = learn_languages(odd_docs)
    rows = odd_docs.filter("length(text) between 1 and 300").select("text", language_of(odd_docs, model).alias("found")).collect()
    for r in [r for r in rows if r.found.lang != "und"][:20]:
        gram = lambda s: language._ngrams(np.frombuffer(s.encode(), np.uint8), np.array([0, len(s.encode())]))[0]
        logs = [sum(float(weights[gram(r.text[i:i + n])[k][0]]) for k, n in enumerate((2, 3)) for i in range(len(r.text) - n + 1))
                for weights in model.log_likelihood]
        assert r.found.lang == model.languages[logs.index(max(logs))]
        assert math.isclose(r.found.score, 1 / sum(math.exp(x - max(logs)) for x in logs), rel_tol=1e-3)


def test_any_number_of_languages(spark):
    """Made-up languages that each use a letter of their own."""
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 300)]
    docs = spark.createDataFrame([(f"{c}a {c}{c} {c}b", f"x-{c}") for c in letters], "text string, lang string")
    assert docs.select("lang", language_of(docs, learn_languages(docs)).alias("f")).filter("lang = f.lang").count() >= 295
