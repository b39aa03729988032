"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a long, b long)`` with the smallest node it reaches.

    Returns ``(node, component)`` for nodes other than the smallest of their
    component.  Each round replaces every node's links by links to its smallest
    neighbour, first among larger nodes and then among smaller ones; the number of
    rounds grows with the logarithm of the component sizes.  Only two aggregate
    numbers per round reach the driver.
    """
    hi, lo = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    links = checkpointed(edges.filter("a != b").select(hi, lo).distinct())
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.selectExpr("hi AS u", "lo AS v").union(links.selectExpr("lo AS u", "hi AS v"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.join(least, "u").filter("v > u").selectExpr("v AS hi", "m AS lo").distinct()
        first = up.groupBy("hi").agg(F.min("lo").alias("m"))
        down = up.join(first, "hi").filter("lo != m").selectExpr("lo AS hi", "m AS lo")
        links = checkpointed(down.union(first).distinct())
    return links.selectExpr("hi AS node", "lo AS component")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
