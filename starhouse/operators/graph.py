"""Connected components as iterated Spark joins.

Links are rewritten by alternating two star steps until every node points at
the smallest node of its component.  The large step links each node's larger
neighbours to the smallest one it knows, the small step does so for the smaller
neighbours; the number of steps grows with the logarithm of the longest
chain, so no limit on it is needed.  Each step stores its links in the shared
folder: a lost executor repeats one step at most.

Minima combine before the shuffle.  The per-node minima are stored before they
are joined back, so both sides of that join are shuffled afresh and adaptive
execution can split a node that holds a large share of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import stored


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see when links stop changing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u")).toDF("u", "v")
    smallest = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "star")
    return stored(both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    smallest = stored(links.groupBy("u").agg(F.min("v").alias("m")), "star")
    moved = links.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return stored(moved.union(smallest).distinct(), "links")


def link_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable.  Links with a NULL end and
    links of a node to itself say nothing and are ignored; repeats are harmless.
    """
    a, b = F.col(left), F.col(right)
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("real"))
                   .where("real").select("u", "v").distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before and now[0]:
        links = _small_star(_large_star(links))
        before, now = now, _fingerprint(links)
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v").distinct()))


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         group: str = "group") -> DataFrame:
    """``(node, component)`` where component is the smallest node id reachable.

    ``nodes`` lists every node (isolated ones form their own component);
    ``memberships`` lists ``(node, group)`` pairs, and nodes that share a group
    are connected.  Each member is linked to its group's smallest member, never
    to all others, so a popular group costs one link per member.
    """
    members = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).dropna().distinct()
    members = stored(members, "members")
    first = stored(members.groupBy("g").agg(F.min("n").alias("first")), "first-members")
    reached = link_components(members.join(first, "g").select("n", "first"), "n", "first")
    return (nodes.select(F.col(node).alias("n")).distinct()
            .join(reached.withColumnRenamed("node", "n"), "n", "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))
