"""Exploring mined itemsets: filters, rankings and per-item measures.

Itemsets are rows ``(items array<string>, freq bigint)`` with items sorted
by code point.  Rankings break ties on the items joined with ``|``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.text import tie_key
from basketlab.operators.numbering import number_rows, rank_top


def itemsets_min_size(sets: DataFrame, n: int) -> DataFrame:
    """Itemsets with at least ``n`` items, with ``items_count``."""
    return sets.where(F.size("items") >= n).select(
        "items", F.size("items").cast("int").alias("items_count"), "freq"
    )


def itemsets_of_size(sets: DataFrame, k: int) -> DataFrame:
    """Itemsets with exactly ``k`` items."""
    return sets.where(F.size("items") == k)


def itemsets_containing(sets: DataFrame, item: str) -> DataFrame:
    """Itemsets with an element exactly equal to ``item``."""
    return sets.where(F.array_contains("items", F.lit(item)))


def itemsets_matching(sets: DataFrame, text: str) -> DataFrame:
    """Itemsets in which any element contains ``text`` (case-sensitive)."""
    return sets.where(F.exists("items", lambda x: x.contains(text)))


def top_itemsets(sets: DataFrame, min_size: int = 3, n: int = 20) -> DataFrame:
    """The ``n`` most frequent itemsets of at least ``min_size`` items, ranked from 1."""
    big = itemsets_min_size(sets, min_size)
    order = [F.col("freq").desc(), tie_key("items").asc()]
    return rank_top(big, order, n).select("rank", "items", "items_count", "freq")


def ranked_itemsets_of_size(sets: DataFrame, k: int) -> DataFrame:
    """All itemsets of exactly ``k`` items, ranked by frequency, then tie key."""
    order = [F.col("freq").desc(), tie_key("items").asc()]
    return number_rows(itemsets_of_size(sets, k), order).select("rank", "items", "freq")


def longest_itemsets(sets: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` itemsets with most items, ties by tie key; frequency plays no part."""
    order = [F.size("items").desc(), tie_key("items").asc()]
    ranked = rank_top(sets, order, n)
    return ranked.select("rank", "items", F.size("items").cast("int").alias("items_count"), "freq")


def items_to_itemsets(sets: DataFrame) -> DataFrame:
    """One row per (item, itemset) where the item is an element of the itemset."""
    return sets.select(F.explode("items").alias("item"), "items", "freq")


def _item_stats(sets: DataFrame) -> DataFrame:
    """Per item: itemsets containing it and, of those, how many hold two or more items."""
    return items_to_itemsets(sets).groupBy("item").agg(
        F.count(F.lit(1)).alias("sets_with_item"),
        F.count_if(F.size("items") > 1).alias("multi_sets_with_item"),
    )


def _first_items(pairs: DataFrame) -> DataFrame:
    """Distinct ``src`` values of a pair list, or of a ``(src)`` table of first items."""
    return pairs.select(F.col("src").alias("item")).distinct()


def item_itemset_share(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each ``src`` of a pair list: itemsets containing it / all itemsets (0 if none).

    ``pairs`` may be the pair list or just its first items (see ``graph.pair_sources``).
    """
    total = sets.agg(F.count(F.lit(1))).scalar()
    joined = _first_items(pairs).join(_item_stats(sets), "item", "left")
    share = F.when(total > 0, F.coalesce("sets_with_item", F.lit(0)) / total.cast("double")).otherwise(F.lit(0.0))
    return joined.select("item", share.cast("double").alias("share"))


def item_multi_share(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each ``src``: share of its itemsets holding two or more items; NULL if none."""
    joined = _first_items(pairs).join(_item_stats(sets), "item", "left")
    share = F.col("multi_sets_with_item") / F.col("sets_with_item").cast("double")
    return joined.select("item", share.alias("share"))


def item_occurrences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each ``src``: its exact occurrences across all itemset elements (0 if none)."""
    joined = _first_items(pairs).join(_item_stats(sets), "item", "left")
    return joined.select("item", F.coalesce("sets_with_item", F.lit(0)).cast("bigint").alias("occurrences"))
