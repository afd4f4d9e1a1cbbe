"""Itemsets by what they earn instead of how often they sell.

Value can grow as an itemset gets longer, so a poor itemset may have rich
supersets and cannot simply be dropped, as mining by support does.  But the
baskets that hold a set bound what any longer set made from it can earn: its
own value there plus that of the basket's items that may still be added.  Sets
whose bound is too low end their branch (after Liu and Qu, CIKM 2012).  Items
are added in ascending order of the value of all baskets that hold them, so
the most popular come last and leave little to add.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import stored


def valuable_itemsets(amounts: DataFrame, min_share: float, min_baskets: int = 2) -> DataFrame:
    """Itemsets of two or more items that earn a share ``min_share`` of everything: ``(items, freq, value_pence)``.

    ``amounts`` has one row ``(basket, item, pence)`` per basket and item, with
    ``pence`` above 0.  An itemset's value is that of its items in the baskets that
    hold all of them, at least ``min_baskets``.  Level by level, each basket extends
    the sets it holds, and values are summed per set before they are shuffled.
    """
    amounts = stored(amounts.select("basket", "item", "pence"), "amounts")
    least = float(amounts.agg(F.sum("pence")).first()[0] or 0) * min_share
    worth = amounts.groupBy("basket").agg(F.sum("pence").alias("worth"))
    reach = amounts.join(worth, "basket").groupBy("item").agg(F.sum("worth").alias("reach"), F.count(F.lit(1)).alias("baskets"))
    promising = reach.where((F.col("reach") >= least) & (F.col("baskets") >= min_baskets))
    # At most (basket size / min_share) items are promising, so one task can number them.
    items = stored(promising.select("item", F.row_number().over(Window.orderBy("reach", "item")).alias("no")), "items")
    entries = F.array_sort(F.collect_list(F.struct("no", "pence"))).alias("rest")
    baskets = amounts.join(items, "item").groupBy("basket").agg(entries)
    held = baskets.where(F.size("rest") > 1).select("basket", F.array().cast("array<int>").alias("set"), F.lit(0).cast("bigint").alias("pence"), "rest")
    # Written out, occurrences are read in pieces of a limited size, however many there are.
    held, levels, size = stored(held, "occurrences"), [], 0
    while True:
        size += 1
        grown = held.select("basket", "set", "pence", "rest", F.posexplode("rest").alias("at", "added")).select(
            "basket",
            F.concat("set", F.array("added.no")).alias("set"),
            (F.col("pence") + F.col("added.pence")).alias("pence"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
        addable = F.aggregate("rest", F.lit(0).cast("bigint"), lambda total, entry: total + entry["pence"])
        sums = grown.groupBy("set").agg(
            F.count(F.lit(1)).alias("freq"), F.sum("pence").alias("value_pence"), F.sum(F.col("pence") + addable).alias("bound")
        )
        level = stored(sums.where((F.col("freq") >= min_baskets) & (F.col("bound") >= least)), "valuable_sets")
        if size > 1:
            levels.append(level.where(F.col("value_pence") >= least).select("set", "freq", "value_pence"))
        held = stored(grown.where(F.size("rest") > 0).join(level.select("set"), "set", "left_semi"), "occurrences")
        if held.isEmpty():
            break
    found = reduce(DataFrame.unionByName, levels) if levels else level.where("false").select("set", "freq", "value_pence")
    named = found.select("*", F.explode("set").alias("no")).join(items, "no").groupBy("set", "freq", "value_pence")
    return named.agg(F.array_sort(F.collect_list("item")).alias("items")).select("items", "freq", F.col("value_pence").cast("bigint"))
