"""Level-wise Apriori on Spark (Agrawal and Srikant, VLDB 1994) and rules from its itemsets.

Frequent items are numbered once in code point order, and baskets are mined as
numbers.  Each level keeps the occurrences ``(basket, itemset, tail)`` of frequent
k-itemsets, where ``tail`` holds the basket's frequent items that sort after
the itemset's last item.  Level k+1 extends every occurrence by one tail
item, counts the extensions per itemset (combined on the map side before the
shuffle, so an itemset held by a third of all baskets still ships one partial
count per task) and keeps the occurrences of the frequent ones.
Baskets are never crossed with candidate lists, and mining stops at the
first empty level.  Levels are small tables written to the shared work folder,
so plans do not grow from level to level and nothing stays in memory afterwards.

Supports can be tested two ways: ``"count"`` keeps freq >= ceil(s * N) and
``"fraction"`` keeps freq / N >= s, both in double precision.  With a
``group_col`` every group (for example a country) is mined separately in
the same jobs, each against its own basket count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import stored

# Occurrences are written out every this many levels; in between they are cached.
STORE_EVERY = 4


def frequent_itemsets_apriori(
    baskets: DataFrame,
    min_support: float,
    items_col: str = "items",
    group_col: str | None = None,
    threshold: str = "count",
    max_len: int | None = None,
    basket_col: str | None = None,
    min_count: int = 1,
) -> DataFrame:
    """Frequent itemsets ``([group], items, freq, n)`` of a basket table, level by level.

    ``items_col`` must hold each basket's distinct items (NULL-free); every
    row is one basket and counts toward N (``n``) of its group.
    ``basket_col`` names a key that is unique per basket (within a group);
    without one, baskets are numbered and written out so the numbers stay
    fixed if a task is re-run.  An itemset in fewer than ``min_count`` baskets
    is never frequent.
    """
    if threshold not in ("count", "fraction"):
        raise ValueError(f"threshold must be 'count' or 'fraction', not {threshold!r}")
    g = [group_col] if group_col else []
    if basket_col:
        tagged = baskets.select(*g, F.col(basket_col).alias("_bid"), F.col(items_col).alias("_items")).persist()
    else:
        numbered = baskets.select(*g, F.col(items_col).alias("_items")).withColumn("_bid", F.monotonically_increasing_id())
        tagged = stored(numbered, "baskets")
    # One row per group.
    per_group = tagged.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    totals = stored(per_group, "basket_counts") if g else None
    total = None if g else per_group.first()["_n"]

    def frequent(counts: DataFrame) -> DataFrame:
        known = counts.join(totals, g) if g else counts.withColumn("_n", F.lit(total).cast("bigint"))
        s, n = F.lit(float(min_support)), F.col("_n").cast("double")
        reached = F.col("freq") >= F.ceil(s * n) if threshold == "count" else F.col("freq") / n >= s
        return known.where(reached & (F.col("freq") >= min_count))

    members = tagged.select("_bid", *g, F.explode("_items").alias("_item"))
    single = frequent(members.groupBy(*g, "_item").agg(F.count(F.lit(1)).alias("freq")))
    # At most (mean basket size / support) items of each group are frequent, so one task can number them.
    single = stored(single.withColumn("_no", F.dense_rank().over(Window.orderBy("_item"))), "itemsets")
    levels = []
    kept = members.join(single.select(*g, "_item", "_no"), [*g, "_item"])
    of_basket = kept.groupBy("_bid", *g).agg(F.sort_array(F.collect_list("_no")).alias("_tail"))
    occurrences = of_basket.where(F.size("_tail") > 1).select("_bid", *g, F.array().cast("array<int>").alias("_set"), "_tail").persist()
    held, size = [tagged, occurrences], 1
    while max_len is None or size <= max_len:
        extended = occurrences.select("_bid", *g, "_set", F.posexplode("_tail").alias("_pos", "_no"), "_tail").select(
            "_bid",
            *g,
            F.concat("_set", F.array("_no")).alias("_set"),
            F.slice("_tail", F.col("_pos") + 2, F.size("_tail")).alias("_tail"),
        )
        if size > 1:
            counted = frequent(extended.groupBy(*g, "_set").agg(F.count(F.lit(1)).alias("freq")))
            level = stored(counted, "itemsets")
            # Counting has filled the cache of the current occurrences; nothing before them is read again.
            while len(held) > 1:
                held.pop(0).unpersist()
            if level.isEmpty():
                break
            levels.append(level)
            extended = extended.join(level.select(*g, "_set"), [*g, "_set"], "left_semi")
            if size == max_len:
                break
        following = extended.where(F.size("_tail") > 0)
        occurrences = stored(following, "occurrences") if size % STORE_EVERY == 0 else following.persist()
        held.append(occurrences)
        size += 1
    for table in held:
        table.unpersist()
    sets = single.select(*g, F.array("_item").alias("items"), "freq", "_n")
    if levels:
        sets = sets.unionByName(stored(_named(reduce(DataFrame.unionByName, levels), single, g), "itemsets"))
    return sets.select(*g, "items", F.col("freq").cast("bigint"), F.col("_n").cast("bigint").alias("n"))


def _named(sets: DataFrame, single: DataFrame, g: list[str]) -> DataFrame:
    """Itemsets ``([group], items, freq, _n)`` with item texts in place of numbers."""
    names = single.select("_no", "_item").distinct()
    rows = sets.select("*", F.explode("_set").alias("_no")).join(names, "_no")
    items = F.sort_array(F.collect_list(F.struct("_no", "_item")))["_item"]
    named = rows.groupBy(*g, "_set").agg(items.alias("items"), F.first("freq").alias("freq"), F.first("_n").alias("_n"))
    return named.select(*g, "items", "freq", "_n")


def _split_side(items: str, mask: str, bit: int) -> Column:
    """Elements of ``items`` whose bit in ``mask`` equals ``bit``."""
    return F.expr(f"filter({items}, (x, i) -> ((({mask}) >> i) & 1) = {int(bit)})")


def rules_from_itemsets(sets: DataFrame, min_confidence: float, min_lift: float | None = None,
                        min_length: int = 2) -> DataFrame:
    """Every rule X -> Y from itemsets ``(items, freq, n)``, X and Y non-empty, disjoint.

    Every split of an itemset Z with at least ``min_length`` items is tried:
    confidence = freq(Z)/freq(X), lift = confidence / (freq(Y)/N) and
    support = freq(Z)/N, all in double precision, thresholds inclusive.
    The frequencies of X and Y come from joins to the itemset table, which
    holds every subset of a frequent itemset.
    """
    z = sets.where(F.size("items") >= min_length)
    masks = F.expr("sequence(CAST(1 AS BIGINT), shiftleft(CAST(1 AS BIGINT), size(items)) - 2)")
    splits = z.select(
        F.col("items").alias("_z"), F.col("freq").alias("_fz"), F.col("n").alias("_n"), F.explode(masks).alias("_m")
    ).select(
        "_fz", "_n", _split_side("_z", "_m", 1).alias("antecedent"),
        _split_side("_z", "_m", 0).alias("consequent"),
    )
    freq_x = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fx"))
    freq_y = sets.select(F.col("items").alias("consequent"), F.col("freq").alias("_fy"))
    with_x = splits.join(freq_x, "antecedent")
    conf = F.col("_fz") / F.col("_fx").cast("double")
    with_x = with_x.withColumn("confidence", conf).where(F.col("confidence") >= F.lit(float(min_confidence)))
    with_y = with_x.join(freq_y, "consequent")
    lift = F.col("confidence") / (F.col("_fy") / F.col("_n").cast("double"))
    out = with_y.withColumn("lift", lift)
    if min_lift is not None:
        out = out.where(F.col("lift") >= F.lit(float(min_lift)))
    return out.select(
        "antecedent",
        "consequent",
        (F.col("_fz") / F.col("_n").cast("double")).alias("support"),
        "confidence",
        "lift",
    )


def apriori_rules(baskets: DataFrame, min_support: float, min_confidence: float, min_lift: float | None = None,
                  min_length: int = 2, items_col: str = "items", basket_col: str | None = None) -> DataFrame:
    """Apriori itemsets with support fraction >= ``min_support``, then every qualifying rule."""
    sets = frequent_itemsets_apriori(baskets, min_support, items_col, threshold="fraction", basket_col=basket_col)
    return rules_from_itemsets(sets, min_confidence, min_lift, min_length)


def with_support(sets: DataFrame) -> DataFrame:
    """``(items, support)`` from Apriori output, support = freq / N."""
    return sets.select("items", (F.col("freq") / F.col("n").cast("double")).alias("support"))
