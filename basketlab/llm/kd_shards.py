"""Shards of equal size by k-d tree partitioning over metadata.

The tree splits all rows at the weighted median along the dimension in which
they spread most, and splits the halves again until the leaves reach the target
bytes.  Rows of a shard are therefore alike in their metadata, and shards are
alike in size.

Medians come from distributed histograms: every pass sums the weights in
equal-width buckets for all nodes of a level at once, then looks into the bucket
that holds the median.  The driver only sees these sums.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import stored

BUCKETS = 2048
# A median is close enough when the undecided weight is this share of a leaf.
TOLERANCE = 0.0005
# Rows numbered together within a shard.
CHUNK_ROWS = 10_000


class Node(NamedTuple):
    """Rows with ``condition``, to be split into ``leaves`` shards from number ``first``."""

    condition: Column
    first: int
    leaves: int


def _number(nodes: list[Node]) -> Column:
    """Each row's node among ``nodes``; NULL for rows of none."""
    return F.coalesce(*[F.when(n.condition, F.lit(i)) for i, n in enumerate(nodes)])


def _pick(nodes: list, value) -> Column:
    """``value(i)`` of each row's node."""
    return F.element_at(F.array(*[value(i) for i in range(len(nodes))]), F.col("_node") + 1)


def _split_level(rows: DataFrame, nodes: list[Node], dims: list[str], spread: dict[str, float]) -> list[Node]:
    """Split every node with more than one leaf at the weighted median of its widest dimension."""
    tagged = rows.withColumn("_node", _number(nodes)).where("_node is not null")
    bounds = [f(c).alias(f"{n}_{c}") for c in [*dims, "_tie"] for n, f in (("low", F.min), ("high", F.max))]
    extents = {r["_node"]: r for r in tagged.groupBy("_node").agg(F.sum("_weight").alias("weight"), *bounds).collect()}
    nodes = [n for i, n in enumerate(nodes) if i in extents]
    extents = [extents[i] for i in sorted(extents)]
    if not nodes:
        return []
    tagged = rows.withColumn("_node", _number(nodes)).where("_node is not null")
    widest = [max(dims, key=lambda d: (e[f"high_{d}"] - e[f"low_{d}"]) / spread[d]) for e in extents]
    goal = [float(e["weight"]) * (n.leaves // 2) / n.leaves for n, e in zip(nodes, extents)]
    slack = [float(e["weight"]) / n.leaves * TOLERANCE for n, e in zip(nodes, extents)]
    # Rows below the bracket are left of the cut; first along the dimension, then along the tie-breaker.
    value, fixed = list(widest), [None] * len(nodes)
    low = [e[f"low_{d}"] for e, d in zip(extents, widest)]
    high = [e[f"high_{d}"] for e, d in zip(extents, widest)]
    below, done = [0.0] * len(nodes), [False] * len(nodes)
    while not all(done):
        width = [max(1, -(-(h - l + 1) // BUCKETS)) for l, h in zip(low, high)]
        in_value = lambda i: F.lit(True) if fixed[i] is None else F.col(widest[i]) == fixed[i]
        current = tagged.where(_pick(nodes, lambda i: F.lit(not done[i]) & in_value(i)))
        position = _pick(nodes, lambda i: F.col(value[i]).cast("bigint"))
        start, end, step = (_pick(nodes, lambda i, v=v: F.lit(v[i]).cast("bigint")) for v in (low, high, width))
        sums = (
            current.withColumn("_at", position)
            .where((F.col("_at") >= start) & (F.col("_at") <= end))
            .groupBy("_node", F.floor((F.col("_at") - start) / step).alias("_bucket"))
            .agg(F.sum("_weight").alias("w"), F.count("*").alias("n"), F.min("_at").alias("from"), F.max("_at").alias("to"))
            .collect()
        )
        for i in range(len(nodes)):
            if done[i]:
                continue
            buckets = sorted((r["from"], r["to"], float(r["w"]), r["n"]) for r in sums if r["_node"] == i)
            for low[i], high[i], weight, count in buckets:
                if below[i] + weight > goal[i] or high[i] == buckets[-1][1]:
                    break
                below[i] += weight
            small = weight <= slack[i] or count == 1
            if small or low[i] == high[i] and value[i] == "_tie":
                # The undecided rows go to the side that is then closer to its goal.
                done[i] = True
                if goal[i] - below[i] > weight / 2:
                    low[i] = high[i] + 1
            elif low[i] == high[i]:
                fixed[i], value[i] = low[i], "_tie"
                low[i], high[i] = extents[i]["low__tie"], extents[i]["high__tie"]
    children = []
    for i, node in enumerate(nodes):
        left = F.col(value[i]) < low[i]
        if fixed[i] is not None:
            left = (F.col(widest[i]) < fixed[i]) | ((F.col(widest[i]) == fixed[i]) & left)
        half = node.leaves // 2
        children += [Node(node.condition & left, node.first, half), Node(node.condition & ~left, node.first + half, node.leaves - half)]
    return children


def kd_shards(
    rows: DataFrame, id_col: str, size_col: str, dims: list[str], tie_col: str, shards: int | None = None, target_bytes: int | None = None
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Give the number of ``shards`` or the ``target_bytes`` of one.  ``dims`` are
    integer metadata columns and ``tie_col`` an integer that tells rows with
    equal metadata apart; NULL counts as 0 in all of them and in ``size_col``.
    Rows equal in all of these cannot be separated and share a shard.  All rows
    and columns are kept; columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keys = {f"_d{i}": F.coalesce(F.col(d).cast("bigint"), F.lit(0)) for i, d in enumerate(dims)}
    # Two bits less, so that differences of ties fit into 64 bits.
    keys |= {"_tie": F.coalesce(F.shiftright(F.col(tie_col).cast("bigint"), 2), F.lit(0)), "_weight": F.coalesce(F.col(size_col).cast("bigint"), F.lit(0))}
    table = stored(rows.select(*kept, *[c.alias(n) for n, c in keys.items()]), "shards")
    names = [n for n in keys if n.startswith("_d")]
    whole = table.agg(F.count("*").alias("n"), F.sum("_weight").alias("w"), *[(F.max(n) - F.min(n)).alias(n) for n in names]).first()
    leaves = shards or max(1, math.ceil((whole["w"] or 0) / target_bytes))
    spread = {n: max(1, whole[n] or 0) for n in names}

    level, cut = [Node(F.lit(True), 0, leaves)], []
    while level:
        cut += [n for n in level if n.leaves == 1]
        level = _split_level(table, [n for n in level if n.leaves > 1], names, spread) if any(n.leaves > 1 for n in level) else []
    shard = F.coalesce(*[F.when(n.condition, F.lit(n.first)) for n in cut], F.lit(0))

    # Number the rows of a shard in chunks, so that no task holds a whole shard.
    chunks = max(1, whole["n"] // (leaves * CHUNK_ROWS) + 1)
    placed = table.withColumn("shard", shard).withColumn("_chunk", F.pmod(F.xxhash64(id_col, "_tie"), F.lit(chunks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_chunk").count().select("shard", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("shard", "_chunk").orderBy(id_col, "_tie"))
    numbered = placed.withColumn("_row", within).join(offsets, ["shard", "_chunk"])
    return numbered.select(*kept, "shard", (F.col("_offset") + F.col("_row") - 1).alias("slot"))
