"""Mining jobs over invoice lines and basket files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import apriori, itemsets, mining
from basketlab.operators.baskets import build_baskets
from basketlab.plans.common import (
    EXPLORE_SUPPORT,
    description_baskets,
    description_itemsets,
    exported_lines,
    invoice_lines,
    stock_code_baskets,
)
from basketlab.session import checkpoint
from basketlab.sources.tables import read_table
from basketlab.functions.text import split_items


def top_itemsets_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 combinations of three or more products most often bought together."""
    return itemsets.top_itemsets(description_itemsets(spark, data_dir, EXPLORE_SUPPORT), 3, 20)


def frequent_itemsets_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent description itemset at support 0.02 with its basket count."""
    return description_itemsets(spark, data_dir, 0.02)


def text_export_top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-itemset job run from the raw CSV export instead of the landed table.

    An empty description field is the empty-string item here, as a text
    split would read it.
    """
    rows = exported_lines(spark, data_dir, empty_description_as_null=False)
    baskets = build_baskets(rows, "invoice_no", "description")
    sets = mining.frequent_itemsets(baskets, EXPLORE_SUPPORT, basket_col="invoice_no")
    return itemsets.top_itemsets(sets, 3, 20)


def basket_file_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets at support 0.2 of the basket text file, one basket per line."""
    baskets = read_table(spark, data_dir, "basket_text").select(split_items("value", " ").alias("items"))
    return mining.frequent_itemsets(baskets, 0.2)


def stock_code_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent stock-code itemsets at support 0.05 of baskets."""
    return mining.frequent_itemsets(stock_code_baskets(spark, data_dir), 0.05, basket_col="invoice_no")


def stock_code_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-item-consequent rules from stock-code baskets at support 0.5, confidence 0.6."""
    return mining.association_rules(stock_code_baskets(spark, data_dir), 0.5, 0.6, basket_col="invoice_no")


def stock_code_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes recommended per invoice by the stock-code rules."""
    baskets = checkpoint(stock_code_baskets(spark, data_dir))
    return _recommend_from(baskets, 0.5, 0.6)


def description_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-item-consequent rules from description baskets at support 0.002, confidence 0.1."""
    return mining.association_rules(description_baskets(spark, data_dir), EXPLORE_SUPPORT, 0.1, basket_col="invoice_no")


def description_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products recommended per invoice by the description rules."""
    baskets = checkpoint(description_baskets(spark, data_dir))
    return _recommend_from(baskets, EXPLORE_SUPPORT, 0.1)


def _recommend_from(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Mine once, derive one-item-consequent rules and recommend, keying rules on their rarest item."""
    sets = apriori.frequent_itemsets_apriori(baskets, min_support, threshold="count", basket_col="invoice_no")
    rules = mining.single_consequent_rules(sets, min_confidence)
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    return mining.recommend(baskets, rules, "invoice_no", item_counts=singles)


def country_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description itemsets per customer country in at least 0.02 of that country's baskets and two of them."""
    lines = invoice_lines(spark, data_dir).where(F.col("country").isNotNull())
    baskets = build_baskets(lines.select("country", "invoice_no", "description"),
                            "invoice_no", "description", group_cols=["country"])
    sets = apriori.frequent_itemsets_apriori(baskets, 0.02, group_col="country", threshold="count",
                                             basket_col="invoice_no", min_count=2)
    return sets.select("country", "items", "freq")


def apriori_itemsets_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description itemsets with support at least 0.6, found level by level."""
    sets = apriori.frequent_itemsets_apriori(description_baskets(spark, data_dir), 0.6, threshold="fraction",
                                             basket_col="invoice_no")
    return apriori.with_support(sets)


def apriori_rules_by_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with consequents of any size from stock-code baskets (0.5, 0.7, lift 1.2)."""
    return apriori.apriori_rules(stock_code_baskets(spark, data_dir), 0.5, 0.7, 1.2, 2, basket_col="invoice_no")


def apriori_rules_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with consequents of any size from description baskets (0.5, 0.7, lift 1.2)."""
    return apriori.apriori_rules(description_baskets(spark, data_dir), 0.5, 0.7, 1.2, 2, basket_col="invoice_no")


def apriori_rules_low_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules from description baskets at support 0.002, confidence 0.002, lift 1.2."""
    return apriori.apriori_rules(description_baskets(spark, data_dir), 0.002, 0.002, 1.2, 2, basket_col="invoice_no")


def rule_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country's invoices that get at least one recommendation from the description rules.

    An invoice belongs to the smallest non-NULL country on its lines (NULL
    when none); rules are those of :func:`description_rules`.
    """
    lines = invoice_lines(spark, data_dir)
    baskets = checkpoint(build_baskets(lines.select("invoice_no", "description"), "invoice_no", "description"))
    recs = _recommend_from(baskets, EXPLORE_SUPPORT, 0.1)
    countries = lines.groupBy("invoice_no").agg(F.min("country").alias("country"))
    joined = recs.join(countries, "invoice_no")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.size("prediction") > 0).alias("covered"),
    ).select("country", "invoices", "covered", (F.col("covered") / F.col("invoices").cast("double")).alias("coverage"))
