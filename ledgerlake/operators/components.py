"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.storage import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of a link table ``(a, b)`` with the smallest node they are connected to.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. The number of rounds grows with the logarithm of the longest
    chain, and the table never grows beyond the number of links. Each round is checkpointed to shared
    storage, so a lost executor costs at most one round. Joins merge sorted parts, as the driver's memory
    could not hold the links of a large table.

    Returns ``(node, component)`` for every node that is not the smallest of its component. Links with
    a null end and links of a node to itself are ignored; an empty table gives an empty result.
    """
    work_root(links.sparkSession)
    stars = (
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and high <> low")
        .distinct()
        .checkpoint()
    )
    state = _digest(stars)
    while state[0]:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("other").alias("first")).select("node", F.least("node", "first").alias("first"))
        large = both.where("other > node").join(smallest.hint("merge"), "node").select(F.col("other").alias("high"), F.col("first").alias("low"))
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(roots.hint("merge"), "high").select(F.col("low").alias("high"), F.col("root").alias("low")).where("high <> low")
        stars = small.union(roots).distinct().checkpoint()
        before, state = state, _digest(stars)
        if state == before:
            break
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _digest(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell whether a round changed the table."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
