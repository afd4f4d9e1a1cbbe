"""Given itemsets looked up in baskets: what the baskets holding them are worth, and whether rules still hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import stored


def baskets_holding(baskets: DataFrame, itemsets: DataFrame, items_col: str = "items") -> DataFrame:
    """One row per itemset and basket holding all of it: the basket's columns and ``itemset``.

    ``itemsets`` has one column ``itemset`` of distinct, non-empty arrays.
    Each is looked up by the item that the fewest baskets hold, so a popular
    item does not bring its baskets to every itemset with it.
    """
    members = baskets.select("*", F.explode(items_col).alias("_key"))
    counts = members.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    wanted = itemsets.select("itemset", F.explode("itemset").alias("_key"))
    # An item that no basket holds leaves its itemsets without a match.
    rarest = F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), F.col("_key").alias("item")))["item"]
    keyed = wanted.join(counts, "_key", "left").groupBy("itemset").agg(rarest.alias("_key"))
    # Once written, a small table of itemsets is known to be small and goes to the baskets, not these to it.
    keyed = stored(keyed, "itemset_keys")
    held = F.size(F.array_except("itemset", items_col)) == 0
    return members.join(keyed, "_key").where(held).drop("_key")


def itemset_revenue(sets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Money earned by itemsets ``(items, freq)`` and by the baskets that hold them.

    ``baskets`` has ``items``, ``amounts`` (value of each item in the basket)
    and ``value_pence`` (value of the whole basket).
    """
    matches = baskets_holding(baskets, sets.select(F.col("items").alias("itemset")))
    own = F.aggregate("itemset", F.lit(0).cast("bigint"), lambda total, item: total + F.col("amounts")[item])
    sums = matches.groupBy("itemset").agg(
        F.sum(own).cast("bigint").alias("items_pence"), F.sum("value_pence").cast("bigint").alias("basket_pence")
    )
    everything = baskets.agg(F.sum("value_pence")).first()[0] or 0
    share = F.col("basket_pence") / F.nullif(F.lit(float(everything)), F.lit(0.0))
    return sets.join(sums, sets["items"] == sums["itemset"]).select(
        "items", "freq", "items_pence", "basket_pence", share.alias("revenue_support")
    )


def backtest_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Rules ``(antecedent, consequent, confidence, lift)`` with the same measures in other ``baskets``.

    ``later_confidence`` is NULL if no basket holds the antecedent, and
    ``later_lift`` also if none holds the consequent.
    """
    whole = F.array_sort(F.concat("antecedent", "consequent"))
    rules = stored(rules.select("antecedent", "consequent", "confidence", "lift", whole.alias("_whole")), "rules")
    sets = rules.select(F.explode(F.array("antecedent", "consequent", "_whole")).alias("itemset")).distinct()
    counts = stored(baskets_holding(baskets, sets).groupBy("itemset").agg(F.count(F.lit(1)).alias("_n")), "itemset_counts")
    total, rated = baskets.count(), rules
    for column, name in (("antecedent", "_x"), ("consequent", "_y"), ("_whole", "_xy")):
        rated = rated.join(counts.select(F.col("itemset").alias(column), F.col("_n").alias(name)), column, "left")
    confidence = F.when(F.col("_x").isNotNull(), F.coalesce("_xy", F.lit(0)) / F.col("_x").cast("double"))
    return rated.withColumn("later_confidence", confidence).select(
        "antecedent", "consequent", "confidence", "lift",
        F.coalesce("_x", F.lit(0)).cast("bigint").alias("later_baskets"),
        "later_confidence",
        (F.col("later_confidence") / (F.col("_y") / F.lit(float(max(total, 1))))).alias("later_lift"),
    )
