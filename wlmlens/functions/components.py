"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wlmlens.session import discard, stored


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see when they stop changing."""
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``links`` (columns a, b).

    ``component`` is the smallest node reachable through links in either
    direction.  Links to itself and NULL ends are ignored.

    Links are rewritten in two alternating steps until each component is a star
    around its smallest node: every node first hands its larger neighbours,
    then its smaller ones, the smallest node it knows.  The rounds grow with
    the logarithm of the longest chain; there is no cap.  Each step only
    takes a minimum per node (combined before the shuffle) and joins it back, so a
    node with very many links can be split by adaptive execution.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest).distinct()
        )
        after = stored(small, "links")
        discard(edges)
        edges, before, state = after, state, _state(after)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
