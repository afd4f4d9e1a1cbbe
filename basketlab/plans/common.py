"""Inputs shared by the jobs: invoice lines and their description baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators.baskets import build_baskets
from basketlab.operators.mining import frequent_itemsets
from basketlab.session import fresh_dir, stored
from basketlab.sources.files import write_parquet
from basketlab.sources.invoice_text import parse_lines, split_rejects
from basketlab.sources.tables import read_table

# Support at which description itemsets are explored and ranked.
EXPLORE_SUPPORT = 0.002


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def exported_lines(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None, empty_description_as_null: bool = True
) -> DataFrame:
    """Invoice rows of the raw CSV export; lines that are no record go to a quarantine table.

    The export is parsed once into a stored table, from which both are read.
    """
    text = read_table(spark, data_dir, "invoice_text")
    rows, rejects = split_rejects(stored(parse_lines(text, empty_description_as_null=empty_description_as_null), "parsed_export"))
    write_parquet(rejects, quarantine_dir or fresh_dir(spark, "invoice_text_quarantine"))
    return rows


def description_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per invoice: its distinct non-NULL descriptions, sorted."""
    lines = invoice_lines(spark, data_dir).select("invoice_no", "description")
    return build_baskets(lines, "invoice_no", "description")


def stock_code_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per invoice: its distinct stock codes, sorted."""
    lines = invoice_lines(spark, data_dir).select("invoice_no", "stock_code")
    return build_baskets(lines, "invoice_no", "stock_code")


def description_itemsets(spark: SparkSession, data_dir: str, min_support: float = EXPLORE_SUPPORT) -> DataFrame:
    """Frequent description itemsets ``(items, freq)`` at ``min_support``."""
    return frequent_itemsets(description_baskets(spark, data_dir), min_support, basket_col="invoice_no")


def copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(src, dst)`` of two different items bought in one basket."""
    from basketlab.operators.graph import basket_pairs, distinct_pairs

    return distinct_pairs(basket_pairs(description_baskets(spark, data_dir)))
