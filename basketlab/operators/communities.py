"""Communities of a weighted graph: groups linked more closely than their members' degrees explain.

The measure is modularity: the share of all edge weight that lies inside
groups, less the share expected if edges were dealt by degree alone.  Every
vertex starts alone.  In each round every group names the neighbour with which
a merger would raise modularity most; pairs that name each other merge, and
the larger of the two also takes in others that named it, as long as the
members taken in before have not spoilt their gain.  A hub with thousands of
neighbours so needs few rounds.  Single vertices then move between groups where
that helps, and groups that have come apart are split.

All steps are joins and sums over the edge table; only the total weight and
whether a round changed anything reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.graph import connected_components
from basketlab.session import stored

# Part of its own gain that a merger must still bring after others have joined the same group.
KEPT_GAIN = 0.7
# Rounds of moves; half of the vertices may move in each, so that neighbours rarely swap places.
MOVES = 4


def communities(edges: DataFrame) -> DataFrame:
    """Group the vertices of ``(src, dst, weight)``: ``(item, community, community_size)``.

    Edges are undirected, each pair of vertices occurs once, and weights are
    positive whole numbers.  ``community`` is the group's smallest item.  The
    edges inside a group link all of its items.  The same edges give the same
    groups.
    """
    there = edges.select(F.col("src").alias("item"), F.col("dst").alias("other"), F.col("weight").cast("bigint").alias("weight"))
    links = stored(there.unionByName(there.select(F.col("other").alias("item"), F.col("item").alias("other"), "weight")), "links")
    total = float((links.agg(F.sum("weight")).first()[0] or 0) / 2)
    groups = stored(links.groupBy("item").agg(F.sum("weight").alias("degree")).withColumn("group", F.col("item")), "groups")
    while True:
        merged = _merged(links, groups, total)
        if merged is None:
            break
        groups = merged
    for turn in range(MOVES):
        groups = _moved(links, groups, total, turn)
    inside = _with_groups(links, groups).where(F.col("group") == F.col("near")).select(F.col("item").alias("src"), F.col("other").alias("dst"))
    linked = connected_components(inside)
    # A vertex without a neighbour in its group is a group of its own.
    found = groups.select("item").join(linked, "item", "left")
    return found.select(
        "item", F.coalesce("component", "item").alias("community"), F.coalesce("component_size", F.lit(1)).alias("community_size")
    )


def _with_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Links with the ``group`` and ``degree`` of the item and the group ``near`` of the other."""
    near = groups.select(F.col("item").alias("other"), F.col("group").alias("near"))
    return links.join(groups, "item").join(near, "other")


def _gain(weight: str, degree: str, other_degree: str, total: float) -> Column:
    """Change in modularity when two groups with ``weight`` between them become one."""
    by_chance = F.col(degree).cast("double") * F.col(other_degree).cast("double") / F.lit(2 * total * total)
    return F.col(weight) / F.lit(total) - by_chance


def _merged(links: DataFrame, groups: DataFrame, total: float) -> DataFrame | None:
    """Groups after one round of mergers; None if no merger raises modularity."""
    between = _with_groups(links, groups).where(F.col("group") != F.col("near"))
    between = between.groupBy("group", "near").agg(F.sum("weight").alias("weight"))
    degrees = groups.groupBy("group").agg(F.sum("degree").alias("degree"))
    near_degrees = degrees.select(F.col("group").alias("near"), F.col("degree").alias("near_degree"))
    rated = between.join(degrees, "group").join(near_degrees, "near").withColumn("gain", _gain("weight", "degree", "near_degree", total))
    # Equal gains are told apart by a hash, in the same way from both sides.
    pair = F.xxhash64(F.least("group", "near"), F.greatest("group", "near")).alias("pair")
    best = F.max(F.struct("gain", pair, "near", "near_degree", "weight")).alias("best")
    wishes = rated.where("gain > 0").groupBy("group", "degree").agg(best).select("group", "degree", "best.*").persist()
    if wishes.isEmpty():
        wishes.unpersist()
        return None
    answers = wishes.select(F.col("group").alias("near"), F.col("near").alias("answer"))
    larger = F.struct("degree", "group") > F.struct("near_degree", "near")
    takers = wishes.join(answers, "near").where((F.col("answer") == F.col("group")) & larger).select("group")
    asking = wishes.join(takers, "group", "left_anti").join(takers.select(F.col("group").alias("near")), "near")
    # The window holds a group's neighbours, at most as many as there are vertices.
    earlier = Window.partitionBy("near").orderBy(F.desc("gain"), "pair").rowsBetween(Window.unboundedPreceding, -1)
    grown = asking.withColumn("near_degree", F.col("near_degree") + F.coalesce(F.sum("degree").over(earlier), F.lit(0)))
    joining = grown.where(_gain("weight", "degree", "near_degree", total) >= KEPT_GAIN * F.col("gain")).select("group", "near")
    result = groups.join(joining, "group", "left").select("item", "degree", F.coalesce("near", "group").alias("group"))
    result = stored(result, "groups")
    wishes.unpersist()
    return result


def _moved(links: DataFrame, groups: DataFrame, total: float, turn: int) -> DataFrame:
    """Groups after half of the vertices have moved to the neighbouring group that suits them best."""
    weights = _with_groups(links, groups).groupBy("item", "degree", "group", "near").agg(F.sum("weight").alias("weight"))
    sizes = groups.groupBy(F.col("group").alias("near")).agg(F.sum("degree").alias("others"))
    own = F.col("near") == F.col("group")
    rated = weights.join(sizes, "near").withColumn("others", F.col("others") - F.when(own, F.col("degree")).otherwise(0))
    rated = rated.withColumn("gain", _gain("weight", "degree", "others", total))
    # Staying wins a tie.
    best = F.max(F.struct("gain", own.alias("own"), "near"))["near"].alias("better")
    turned = F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(2)) == 0
    moves = rated.where(turned).groupBy("item").agg(best)
    return stored(groups.join(moves, "item", "left").select("item", "degree", F.coalesce("better", "group").alias("group")), "groups")
