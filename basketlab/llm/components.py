"""Connected components over numeric keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import stored


def hook_links(edges: DataFrame) -> DataFrame:
    """One round over links ``(v, u)`` with ``v > u``: the same components with shorter ways to their smallest keys.

    Joins are held to shuffles, as broadcasts of links would grow with the input in the driver's memory.
    """
    # Large star: link the larger neighbours to the smallest of all neighbours.
    both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
    large = stored(both.where("u > v").hint("merge").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")))
    # Small star: link a vertex and its smaller neighbours to the smallest of them.
    least = large.groupBy("v").agg(F.min("u").alias("m"))
    small = large.hint("merge").join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
    return stored(small.unionByName(least.select("v", F.col("m").alias("u"))).distinct())


def downward_links(links: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` as distinct ``(v, u)`` with ``v > u``, stored."""
    return stored(links.select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("u")).where("v != u").distinct())


def component_labels(vertices: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Label every vertex with the smallest key it can reach: ``(<key>, label)``.

    ``links`` has columns ``src`` and ``dst``.  Each round hooks every vertex's
    larger neighbours and itself to its smallest neighbour, then keeps the
    smaller links only, so long chains shrink quickly and a hub's links are
    never paired with each other.  Rounds are written to the shared work
    folder and end when no link changes; only two sums reach the driver.
    """
    edges = downward_links(links)
    before = None
    while True:
        edges = hook_links(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias(key), F.col("u").alias("label"))
    return vertices.select(key).hint("merge").join(roots, key, "left").select(key, F.coalesce("label", key).alias("label"))
