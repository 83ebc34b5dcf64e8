import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty, blank and very long texts, ties and repeated rows."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "ka lo mi Ér ta,".split() for b in "no SE ru. 7".split()]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long = text(60), text(30_000)
    rows = [(None, "no id here", "en", "a"), (1, None, "en", "a"), (2, "", None, None), (3, " \t\n", "de", "b"),
            (4, "one", "en", "é"), (5, "one", "en", "z"), (6, long, "de", "b"), (7, long + " end", "de", "a"),
            (8, "one two", None, ""), (8, "one two", None, ""), (9, " nbsp  wide", "fr", "a"),
            (10, "!!! ??? 123", "en", "b"), (11, "x " * 200, "en", "c"), (12, None, None, None)]
    rows += [(i, f"{text(rng.randint(0, 80))} {shared if i % 3 == 0 else ''} {text(5)}", rng.choice(["en", "de"]),
              rng.choice("abc")) for i in range(20, 80)]
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def crowded(odd_docs):
    """The same rows with extra columns whose names the operators also use."""
    from pyspark.sql import functions as F
    names = ["id", "fingerprint", "size", "order", "key", "bucket", "reads", "mix", "position", "matches", "item",
             "component", "lang_pred", "score", "_content", "ids", "row", "n_tokens", "start", "kept"]
    return odd_docs.select("*", *[F.lit(7).alias(n) for n in names])
