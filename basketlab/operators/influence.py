"""Products to which each product leads: random walks with restart on a weighted graph.

A walk starts at a source, follows edges in proportion to their weights and
returns to the source with a fixed probability before each step.  The share of
steps that it spends at an item is the sum of the chances to be there after 0,
1, 2 and more steps since the last return.  Sources do not depend on each
other, so tasks share the sources, and each holds the whole graph.  A graph of
frequent pairs is small however many baskets there are: it has at most as many
edges as a basket has pairs on average, divided by the support.  A larger graph
is not sent to the tasks; its walks are then steps of one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import stored

# Edges, counted in both directions, that every task may hold: about 100 MB with their names.
SHARED_EDGES = 1_000_000
# Numbers a task works on at once.
CELLS = 1 << 22
# Largest share that the last steps may have added to any score; what later ones would add is about six times that.
TOLERANCE = 1e-4


def influence(edges: DataFrame, restart: float = 0.15, shared_edges: int = SHARED_EDGES) -> DataFrame:
    """Long-run share of steps at every item that a source is linked to: ``(source, item, score)``.

    ``edges`` has ``(src, dst, weight)``, one row per unordered pair and weights above
    0.  The source itself is one of its items, and a source's scores sum to 1.
    """
    there = edges.select(F.col("src").alias("item"), F.col("dst").alias("next"), F.col("weight").cast("double").alias("weight"))
    links = there.unionByName(there.select(F.col("next").alias("item"), F.col("item").alias("next"), "weight"))
    total = links.groupBy("item").agg(F.sum("weight").alias("total"))
    links = stored(links.join(total, "item").select("item", "next", (F.col("weight") / F.col("total") * (1 - restart)).alias("chance")), "links")
    sources = links.select(F.col("item").alias("source")).distinct()
    if links.count() > shared_edges:
        return _walk_in_steps(links, sources, restart)
    graph = links.toPandas().sort_values(["next", "item"])
    names = np.sort(graph["item"].unique())
    start, end = np.searchsorted(names, graph["item"]), np.searchsorted(names, graph["next"])
    shared = links.sparkSession.sparkContext.broadcast((names, start, np.searchsorted(end, np.arange(len(names))), graph["chance"].to_numpy()))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, start, firsts, chance = shared.value
        for batch in batches:
            step = max(1, CELLS // len(chance))
            for at in range(0, len(batch), step):
                some = batch["source"].to_numpy()[at : at + step]
                now = np.zeros((len(some), len(names)))
                now[np.arange(len(some)), np.searchsorted(names, some)] = restart
                score, before = now.copy(), now
                # An item may be reached in every second step only.
                while (np.maximum(now, before) > TOLERANCE * score).any():
                    before, now = now, np.add.reduceat(now[:, start] * chance, firsts, axis=1)
                    score += now
                score /= score.sum(1, keepdims=True)
                who, item = np.nonzero(score)
                yield pd.DataFrame({"source": some[who], "item": names[item], "score": score[who, item]})

    return sources.mapInPandas(walk, "source string, item string, score double")


def _walk_in_steps(links: DataFrame, sources: DataFrame, restart: float) -> DataFrame:
    """The same for graphs of any size: each step is a join of all walks with the edges."""
    start = F.lit(restart)
    walks = sources.select("source", F.col("source").alias("item"), start.alias("now"), F.lit(0.0).alias("before"), start.alias("score"))
    walks = stored(walks, "walks")
    while not walks.where(F.greatest("now", "before") > TOLERANCE * F.col("score")).isEmpty():
        moved = walks.join(links, "item").groupBy("source", F.col("next").alias("item")).agg(F.sum(F.col("now") * F.col("chance")).alias("then"))
        both = walks.join(moved, ["source", "item"], "full").fillna(0.0, ["now", "score", "then"])
        walks = stored(
            both.select("source", "item", F.col("then").alias("now"), F.col("now").alias("before"), (F.col("score") + F.col("then")).alias("score")), "walks"
        )
    sums = walks.groupBy("source").agg(F.sum("score").alias("sum"))
    return walks.join(sums, "source").select("source", "item", (F.col("score") / F.col("sum")).alias("score"))
