"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewise.session import stored


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Add ``low``: the least of ``a`` and everything linked to it. Minima combine before the shuffle."""
    least = links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("low"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is the least node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones. The number of
    links never grows, a node's neighbours are never gathered in one place, and
    the number of rounds is logarithmic in practice. Each round is written to
    the shared folder. No links give no rows; self-links and repeats are ignored.
    """
    now = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(now.select("b", "b")).distinct()
        before = state
        both = now.union(now.select("b", "a"))
        larger = _with_least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _with_least_neighbour(larger.filter("a != b").distinct())
        now = stored(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                     .filter("a != b").distinct(), "links")
