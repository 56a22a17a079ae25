"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import stored


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """Per ``id`` of ``pairs`` (id, other): the smallest of itself and its others."""
    lowest = pairs.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("lowest"))
    return stored(lowest, "lowest-neighbour")


def _contract(edges: DataFrame) -> DataFrame:
    """One round: point larger neighbours, then smaller neighbours, of each id at the smallest."""
    down = edges.select(F.col("big").alias("id"), F.col("small").alias("other"))
    up = edges.select(F.col("small").alias("id"), F.col("big").alias("other"))
    lowest = _lowest_neighbour(down.unionByName(up))
    edges = stored(
        edges.join(lowest, edges.small == lowest.id).select("big", F.col("lowest").alias("small")).distinct(), "links"
    )
    lowest = _lowest_neighbour(edges.select(F.col("big").alias("id"), F.col("small").alias("other")))
    moved = edges.join(lowest, edges.big == lowest.id).filter("small > lowest").select(F.col("small").alias("big"), F.col("lowest").alias("small"))
    kept = lowest.select(F.col("id").alias("big"), F.col("lowest").alias("small"))
    return stored(moved.unionByName(kept).distinct(), "links")


def _mark(edges: DataFrame) -> tuple:
    """A count and checksum that tell whether a round changed any link."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every id that has a link, with the smallest id it is connected to (``id``, ``component``).

    Links are undirected. A link with a null end, or of an id with itself,
    connects nothing; an id with no other link is not returned.

    Links are contracted until they form stars around the smallest ids, which
    takes about log(n) rounds for a chain of n links. The per-id minimum is
    stored before it is joined back: both inputs of the join are then plain
    scans, so adaptive execution can split an id with very many links.
    """
    edges = stored(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct(),
        "links",
    )
    before, after = None, _mark(edges)
    while after != before and after[0]:
        edges = _contract(edges)
        before, after = after, _mark(edges)
    roots = edges.select(F.col("small").alias("id"), F.col("small").alias("component")).distinct()
    return edges.select(F.col("big").alias("id"), F.col("small").alias("component")).unionByName(roots)
