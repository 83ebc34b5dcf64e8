"""Text quality by weak supervision: rules vote, and their reliability is learned from how they agree.

Every rule looks at one number of a text and votes good, bad, or not at all.
How often good and bad texts get each vote isn't known; expectation
maximisation estimates it from the votes alone. A text is kept if it is more
likely good than bad, so no single rule decides. All of it runs as DataFrame
expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.session import stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"

# Rule: (share of a text that it looks at, good up to, bad from). What lies between abstains.
RULES: dict[str, tuple[Callable[[], Column], float, float]] = {
    "symbols": (lambda: F.col("n_symbols") / F.col("n_words"), 0.01, 0.1),
    "capitals": (lambda: F.col("n_capitals") / F.col("word_chars"), 0.15, 0.3),
    "punctuation": (lambda: F.col("n_marks") / F.col("word_chars"), 0.08, 0.15),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.05, 0.3),
    "repeated_lines": (lambda: F.col("n_dup_lines") / F.col("n_lines"), 0.0, 0.4),
    "words_without_letters": (lambda: 1 - F.col("n_letter_words") / F.col("n_words"), 0.1, 0.2),
    "word_length": (lambda: F.abs(F.log2(F.col("word_chars") / F.col("n_words") / 5.5)), 0.6, 0.87),  # bad below 3 and from 10 on
}
_VOTES = (-1, 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(windows: Column) -> Column:
    """Number of words inside 3-word windows whose hash occurs more than once."""
    def repeated(ordered: Column) -> Column:
        same = lambda x, i, step: x["hash"] == F.get(ordered, i + step)["hash"]
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["at"]))

    fresh = lambda places: F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.aggregate(_let(_let(ordered, repeated), fresh), F.lit(0), lambda total, n: total + n)


def _repeat_words(words: Column) -> Column:
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))


def text_statistics(text: str | Column) -> Column:
    """A struct of counts over a whole text; null has none of anything.

    ``n_words`` at ASCII white space, ``word_chars`` (their characters),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, ``n_letter_words`` (words
    with a letter), ``n_marks`` (neither letters, digits nor white space), ``n_lines``
    with a word, ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words`` (words in windows of three that occur
    twice or more in the text).
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("repeats")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeats")))
    # A word's first letter and all that follows it match once.
    parts = F.struct(of_words.alias("words"), of_lines.alias("lines"), count(SYMBOLS).alias("symbols"),
                     count(r"\p{Lu}").alias("capitals"), count(rf"\p{{L}}[^{SPACE}]*").alias("letter_words"),
                     count(rf"[^\p{{L}}\p{{M}}\p{{N}}{SPACE}]").alias("marks"))
    return _let(parts, lambda p: F.struct(*[value.cast("long").alias(name) for name, value in {
        "n_words": p["words"]["n"], "word_chars": p["words"]["chars"], "n_symbols": p["symbols"],
        "n_dup_lines": p["lines"]["repeats"], "n_repeat_words": p["words"]["repeats"], "n_capitals": p["capitals"],
        "n_letter_words": p["letter_words"], "n_marks": p["marks"], "n_lines": p["lines"]["n"]}.items()]))


def votes() -> list[Column]:
    """One column per rule over the columns of ``text_statistics``: 1 for good, -1 for bad, 0 for an abstention."""
    return [F.when(F.col("n_words") == 0, 0).when(share() >= bad, -1).when(share() <= good, 1).otherwise(0).alias(name)
            for name, (share, good, bad) in RULES.items()]


def _cells() -> Column:
    """Places in the table of weights that a text's votes add up: 0 for every text, then two for each rule."""
    cast = [F.when(F.col(rule) == vote, 1 + 2 * i + k) for i, rule in enumerate(RULES) for k, vote in enumerate(_VOTES)]
    return F.array_compact(F.array(F.lit(0), *cast))


def _probability(cells: Column, weights: Sequence[float]) -> Column:
    """Probability that a text is good. The weights are one literal, so Spark compiles every round's query once."""
    table = F.lit([float(w) for w in weights])
    return 1 / (1 + F.exp(-F.aggregate(cells, F.lit(0.0), lambda total, cell: total + F.get(table, cell))))


def learn_reliability(patterns: DataFrame, tolerance: float = 1e-4, most_rounds: int = 100) -> list[float]:
    """What each cell adds to the log-odds of a good text, by expectation maximisation.

    ``patterns`` has ``cells`` and ``n``, the number of texts with these votes: a
    few hundred rows, whatever the corpus. At first, texts without a bad
    vote count as good. A bad vote never speaks for a text, nor a good one
    against it, which keeps the two classes from changing places. Learning
    stops when no weight moves by more than ``tolerance``.
    """
    weights = [2.0] + [-4.0, 0.0] * len(RULES)
    for _ in range(most_rounds):
        good = F.col("n") * _probability(F.col("cells"), weights)
        sums = patterns.select("n", good.alias("good"), F.explode("cells").alias("cell")) \
            .groupBy("cell").agg(F.sum("n").alias("all"), F.sum("good").alias("good")).collect()
        found = {r["cell"]: (r["good"], max(r["all"] - r["good"], 0)) for r in sums}
        n_good, n_bad = found.get(0, (0, 0))
        before, weights = weights, [math.log((n_good + 1) / (n_bad + 1))]
        for cell in range(1, len(before)):
            of_good, of_bad = found.get(cell, (0, 0))
            weight = math.log((of_good + 1) / (n_good + 2)) - math.log((of_bad + 1) / (n_bad + 2))
            weights.append(min(weight, 0.0) if cell % 2 else max(weight, 0.0))
        if all(abs(a - b) <= tolerance for a, b in zip(weights, before)):
            break
    return weights


def quality_by_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counts of ``text_statistics``, each rule's vote, and ``quality``.

    ``quality`` is the probability that the text is good, given its votes. Texts
    without words, null ones included, get no votes and so the share of good
    texts in the table. Repeated rows count as often as they occur, other columns are
    ignored, and an empty table gives no rows.
    """
    counts = docs.select(F.col(id_col).alias("id"), text_statistics(F.col(text_col)).alias("counts"))
    voted = stored(counts.select("id", "counts.*").select("*", *votes()), "rule-votes")
    patterns = stored(voted.groupBy(_cells().alias("cells")).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    return voted.withColumn("quality", _probability(_cells(), learn_reliability(patterns)))
