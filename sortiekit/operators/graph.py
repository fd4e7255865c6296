"""Connected components by repeated contraction of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.session import cut_lineage


def connected_members(memberships: DataFrame, member: str, group_keys: list[str]) -> DataFrame:
    """Members linked when they share a group, taken transitively.

    ``memberships`` holds (member, group key columns) rows. Members of a group are never
    paired with each other: each is linked with the group's smallest member only.

    Returns (member, component, component_size); the component is its smallest member.
    """
    rows = cut_lineage(memberships.select(F.col(member).alias("a"), *group_keys).distinct())
    smallest = rows.groupBy(*group_keys).agg(F.min("a").alias("b"))
    found = link_components(rows.join(smallest, group_keys).select("a", "b"))
    labels = rows.select("a").distinct().join(found, F.col("a") == F.col("node"), "left").select(
        F.col("a").alias(member), F.coalesce("component", "a").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(member, "component", "component_size")


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an undirected graph, given as one row per link.

    Alternates two contractions until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. A chain of n
    links settles in about log n passes, and no step gathers a node's neighbours: minima
    are aggregated before the shuffle, and the joins back can split hot nodes.

    Returns (node, component) for every node that occurs in a link with another node;
    the component is its smallest node. Links with a null end are ignored.
    """
    edges = cut_lineage(_downward(links.select(F.col(a).alias("a"), F.col(b).alias("b"))))
    before = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(found) == before:
            break
        before = tuple(found)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(_downward(small))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
