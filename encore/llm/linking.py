"""Groups of similar items from colliding hash keys, without listing all pairs of a group.

A key shared by many similar items would give a number of pairs that grows with the square of
the group. Here every item of a bucket is compared first with the member that shares most
keys with others. Small buckets are then compared in full. Crowded ones are compared with a few
members a round while that links groups; what is still apart in them is joined by rare values,
which leaves out no similar pair. Items of one group are never compared again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import staged


#: Members of a crowded bucket, chosen by hash value, that the others are compared with in each later round.
CENTRES = 8
#: Buckets with more members are crowded.
CROWDED = 16
#: Rounds end when less than one in so many members finds a link; what they left is joined by rare values.
FEW_LINKS = 20


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: columns node, component (other nodes are left out).

    ``links`` has columns a and b (long). Every round connects the neighbours of a node to the
    smallest of them, until all nodes of a component point to one; the number of rounds grows
    with the logarithm of the longest path.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        outward = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        lowest = outward.groupBy("node").agg(F.min("other").alias("least"))
        inward = outward.join(lowest, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = staged(inward.union(lowest.select("node", F.col("least").alias("other"))).distinct(), "links")
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.withColumnRenamed("other", "component").union(roots)


def _settled(edges: DataFrame) -> bool:
    """Whether every node points to one other that points nowhere."""
    rows, nodes = edges.agg(F.count(F.lit(1)), F.count_distinct("node")).first()
    chained = edges.select(F.col("other").alias("node")).join(edges, "node", "left_semi")
    return rows == nodes and chained.isEmpty()


def colliding(buckets: DataFrame) -> DataFrame:
    """Rows of ``buckets`` (key and node, long) whose key more than one node has, each once, with the bucket's size.

    Dealing the rows by key once serves every step, so keys that cost much are not computed again.
    """
    bucket = Window.partitionBy("key")
    shared = (buckets.select("key", "node", F.min("node").over(bucket).alias("least"), F.max("node").over(bucket).alias("most"))
              .where("least < most").select("key", "node").distinct())
    return staged(shared.withColumn("size", F.count(F.lit(1)).over(bucket)), "members")


def similar_groups(members: DataFrame, similar: Callable[[DataFrame], DataFrame], values: Callable[[DataFrame], DataFrame],
                   similarity: float) -> DataFrame:
    """Groups of nodes linked by similarity: columns node, component, for linked nodes.

    ``members`` comes from ``colliding``; ``similar`` returns those of the pairs it is given
    (a < b, distinct) that are similar. ``values`` returns for a column of nodes their sets of
    distinct numbers (node, values); similar nodes have sets with a Jaccard similarity of at
    least ``similarity``. All similar nodes that share a key end in one group.
    """
    shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
    alone = members.join(shared, "node").withColumn("component", F.col("node"))
    links = staged(similar(_with_centres(alone, [F.col("shared")])), "similar")
    placed = _placed(members, connected_components(links))
    small = placed.where(F.col("size") <= CROWDED)
    links = links.union(staged(similar(_across(small, "key").distinct()), "similar"))
    crowded, attempt = members.where(F.col("size") > CROWDED), 0
    while True:
        groups = connected_components(links)
        placed = _mixed(_placed(crowded, groups), "key")
        if placed.isEmpty():
            return groups
        attempt += 1
        found = staged(similar(_with_centres(placed, [
            F.xxhash64(F.lit(attempt), F.lit(i), "key", "node") for i in range(CENTRES)])), "similar")
        links = links.union(found)
        if found.count() * FEW_LINKS < placed.count():
            groups = connected_components(links)
            placed = _mixed(_placed(crowded, groups), "key")
            break
    apart = staged(placed.select("node", "component").distinct(), "apart")
    found = staged(similar(_sharing_rare_values(apart, values(apart.select("node")), similarity)), "similar")
    return groups if found.isEmpty() else connected_components(links.union(found))


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _mixed(placed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` several components share."""
    keys = placed.groupBy(key).agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return placed.join(keys.where("least < most").select(key), key, "left_semi")


def _with_centres(placed: DataFrame, ranks: list[Column]) -> DataFrame:
    """Pairs of each member and those that lead its bucket by one of ``ranks``, from different components."""
    best = [F.max(F.struct(rank.alias("rank"), "node", "component")).alias(f"best{i}") for i, rank in enumerate(ranks)]
    centres = placed.groupBy("key").agg(*best).select("key", F.explode(F.array_distinct(F.array(*(
        F.struct(f"best{i}.node", f"best{i}.component") for i in range(len(ranks)))))).alias("best")).select(
            "key", F.col("best.node").alias("centre"), F.col("best.component").alias("middle"))
    return (placed.join(centres, "key").where("component <> middle")
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())


def _across(rows: DataFrame, key: str, *more: str) -> DataFrame:
    """Pairs (a < b) of nodes that share ``key`` but not the component, with columns ``more`` of both.

    Components are paired before their nodes, so that nodes of one component never meet.
    """
    kinds = rows.select(key, "component").distinct()
    met = (kinds.withColumnRenamed("component", "one").join(kinds.withColumnRenamed("component", "other"), key)
           .where("one < other"))
    left = rows.select(key, F.col("component").alias("one"), F.col("node").alias("x"), *(F.col(c).alias(f"{c}_x") for c in more))
    right = rows.select(key, F.col("component").alias("other"), F.col("node").alias("y"), *(F.col(c).alias(f"{c}_y") for c in more))
    return met.join(left, [key, "one"]).join(right, [key, "other"]).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), *(f"{c}_{side}" for c in more for side in "xy"))


def _sharing_rare_values(nodes: DataFrame, values: DataFrame, similarity: float) -> DataFrame:
    """Pairs of nodes of different components that can reach ``similarity``; none that does is left out.

    With all values in one order, rarest first, two sets that similar share a value among the
    first of each: the part that may differ, and one more. From the places of the first shared
    value follows how many they can share at most.
    """
    held = values.select("node", F.size("values").alias("total"), F.explode("values").alias("value"))
    holders = held.groupBy("value").agg(F.count(F.lit(1)).alias("holders"))
    ordered = held.join(holders, "value").groupBy("node", "total").agg(
        F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("values"))
    leading = F.slice("values", F.lit(1), (F.col("total") - F.ceil(F.col("total") * similarity - 1e-9) + 1).cast("int"))
    first = (ordered.select("node", "total", F.posexplode(leading).alias("place", "at")).where("at.holders > 1")
             .select("node", F.col("at.value").alias("value"), (F.col("total") - F.col("place")).alias("left"), "total"))
    rows = staged(first.join(nodes, "node"), "rare_values")
    most = F.least("left_x", "left_y")
    return (_across(_mixed(rows, "value"), "value", "left", "total")
            .where(most >= similarity * (F.col("total_x") + F.col("total_y") - most) - 1e-9).select("a", "b").distinct())
