"""Baskets: basket membership, one item array per basket, thresholds, one-hot flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.numbering import number_rows


def basket_items(lines: DataFrame, basket_col: str = "invoice_no", item_col: str = "stock_code") -> DataFrame:
    """Distinct (basket, item) membership rows; NULL items are kept as they are."""
    return lines.select(basket_col, item_col).distinct()


def build_baskets(
    lines: DataFrame,
    basket_col: str = "invoice_no",
    item_col: str = "description",
    out_col: str = "items",
    group_cols: list[str] | None = None,
) -> DataFrame:
    """One row per basket with its distinct non-NULL items sorted by code point.

    A basket whose lines all lack the item keeps an empty array, so it still
    counts toward the number of baskets.  Lines are hash-partitioned by
    basket first and each basket is assembled in one pass on the reduce
    side: repeated lines are rare, so a map-side partial set per basket
    would cost more than it saves.
    """
    keys = (group_cols or []) + [basket_col]
    return lines.repartition(*keys).groupBy(*keys).agg(F.sort_array(F.collect_set(item_col)).alias(out_col))


def support_threshold(lines: DataFrame, basket_col: str = "invoice_no", item_col: str = "stock_code",
                      fraction: float = 0.05) -> DataFrame:
    """Mining threshold at ``fraction`` support with the basket count and the row-based figure.

    ``min_count`` is ceil(fraction * baskets) in double precision, the
    frequency an itemset needs; ``row_threshold`` is fraction times the
    membership row count, an older rule of thumb kept for comparison.
    """
    members = lines.select(basket_col, item_col).distinct()
    baskets = lines.agg(F.count_distinct(basket_col)).scalar()
    frac = F.lit(float(fraction)).cast("double")
    return (
        members.agg(F.count(F.lit(1)).cast("bigint").alias("membership_rows"))
        .withColumn("baskets", baskets.cast("bigint"))
        .select(
            "membership_rows",
            "baskets",
            (frac * F.col("membership_rows")).alias("row_threshold"),
            F.ceil(frac * F.col("baskets")).cast("bigint").alias("min_count"),
        )
    )


def item_vocabulary(lines: DataFrame, item_col: str = "description") -> DataFrame:
    """Distinct non-NULL items numbered from 0 in code point order: ``(item, index)``."""
    items = lines.select(F.col(item_col).alias("item")).where(F.col("item").isNotNull()).distinct()
    return number_rows(items, [F.col("item")], name="index", start=0, dtype="int")


def one_hot_baskets(lines: DataFrame, basket_col: str = "invoice_no", item_col: str = "description") -> DataFrame:
    """Sparse item flags per basket over the sorted vocabulary: ``(basket, size, indices)``.

    ``indices`` lists the vocabulary numbers of the basket's items in
    ascending order.  The vocabulary is numbered on the cluster and joined
    to the membership rows.
    """
    vocab = item_vocabulary(lines, item_col)
    size = vocab.agg(F.count(F.lit(1)).cast("int").alias("size"))
    members = lines.select(basket_col, F.col(item_col).alias("item")).distinct()
    flagged = members.join(vocab, "item", "left")
    per_basket = flagged.groupBy(basket_col).agg(
        F.sort_array(F.collect_list("index")).alias("indices")
    )
    return per_basket.select(basket_col, size.scalar().alias("size"), "indices")
